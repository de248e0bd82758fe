"""Stored results follow the raw tables, and half-written ones count for nothing."""

import os

from vlepulse import queries as q
from vlepulse.plans.outcome import OutcomeJob, workdir_for
from vlepulse.schemas import RAW_TABLES, raw_schema
from vlepulse.sources.tables import catalog_version, is_finished, write_table


def test_new_rows_under_the_same_path_give_new_results(spark, tmp_path):
    root = str(tmp_path)
    for name in RAW_TABLES:
        write_table(spark.createDataFrame([], raw_schema(name)), f"{root}/{name}.parquet")
    # Made-up enrolments, each with one click.
    for students in (2, 3):
        ids = range(students)
        rows = {
            "student_info": [("AAA", "2013J", i, "M", "R", "E", "0-10%", "0-35", 0, 60 + i, "N", "Pass") for i in ids],
            "student_registration": [("AAA", "2013J", i, -10, None) for i in ids],
            "vle": [(10, "AAA", "2013J", "quiz", None, None)],
            "student_vle": [("AAA", "2013J", i, 10, 0, 2) for i in ids],
        }
        for name, some in rows.items():
            write_table(spark.createDataFrame(some, raw_schema(name)), f"{root}/{name}.parquet")
        version = catalog_version(spark, root)
        assert catalog_version(spark, root) == version
        assert q.readable_table(spark, root).count() == students
        work = workdir_for(spark, root, version)
        if students == 2:
            earlier = work
    assert work != earlier


def test_half_written_grid_is_made_again(spark, tmp_path, monkeypatch):
    grid = spark.createDataFrame([(400, True)], "num_trees INT, is_best BOOLEAN")
    write_table(grid, f"{tmp_path}/grid")
    assert is_finished(spark, f"{tmp_path}/grid") and not is_finished(spark, f"{tmp_path}/model")
    job = OutcomeJob(spark, grid, str(tmp_path))
    made = []
    monkeypatch.setattr(OutcomeJob, "tune", lambda self: made.append(1) or grid)
    assert job.best_setting()["num_trees"] == 400 and not made
    os.remove(tmp_path / "grid" / "_SUCCESS")
    assert job.best_setting()["num_trees"] == 400 and made == [1]


def test_tables_are_stored_compressed_with_zstd(spark, tmp_path):
    write_table(spark.range(1000).coalesce(1), f"{tmp_path}/table")
    assert [f for f in os.listdir(f"{tmp_path}/table") if f.endswith(".parquet")][0].endswith(".zstd.parquet")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1000
