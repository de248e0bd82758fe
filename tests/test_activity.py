"""Click rollups and the master table: hand-worked rows and the reference SQL."""

import pytest

from tests.helpers import assert_same_rows
from vlepulse.operators import activity
from vlepulse.plans import enrolment as E
from vlepulse.schemas import raw_schema
from vlepulse.sources.tables import read_catalog

# Made-up enrolments, sites and clicks for a hand-worked example.
INFO = [
    ("AAA", "2013J", 1, "M", "R", "E", "0-10%", "0-35", 0, 60, "N", "Pass"),
    ("AAA", "2013J", 2, "M", "R", "E", "20-30%", "0-35", 0, 60, "N", "Withdrawn"),
    ("AAA", "2013J", 3, "M", "R", "E", None, "0-35", 0, 120, "N", "Fail"),
    ("AAA", "2013J", 4, "M", "R", "E", "0-10%", "0-35", 0, 60, "N", "Fail"),
    ("BBB", "2014B", 1, "M", "R", "E", "0-10%", "0-35", 0, 240, "N", "Distinction"),
]
REG = [(m, p, s, -10, None) for m, p, s, *_ in INFO]
SITES = [(10, "AAA", "2013J", "homepage", None, None), (11, "AAA", "2013J", "quiz", None, None),
         (12, "AAA", "2013J", "url", None, None), (20, "BBB", "2014B", "homepage", None, None)]
CLICKS = [
    ("AAA", "2013J", 1, 10, 0, 2), ("AAA", "2013J", 1, 10, 0, 2), ("AAA", "2013J", 1, 10, 1, 5),
    ("AAA", "2013J", 1, 11, 1, 7), ("AAA", "2013J", 2, 10, -3, 1), ("AAA", "2013J", 2, 99, 4, 9),
    ("AAA", "2013J", 3, 12, 2, 4), ("BBB", "2014B", 1, 20, 5, 6),
]


@pytest.fixture(scope="module")
def small(spark):
    def mk(rows, name):
        return spark.createDataFrame(rows, raw_schema(name))

    return {"student_info": mk(INFO, "student_info"), "student_registration": mk(REG, "student_registration"),
            "vle": mk(SITES, "vle"), "student_vle": mk(CLICKS, "student_vle")}


def test_master_table_hand_worked(small):
    m = {(r["code_module"], r["id_student"]): r for r in E.master_table(small).collect()}
    assert len(m) == 4
    a1 = m[("AAA", 1)]
    assert (a1["n_days_homepage"], a1["avg_sum_clicks_homepage"]) == (2, 3.0)
    assert (a1["n_days_quiz"], a1["avg_sum_clicks_quiz"]) == (1, 7.0)
    assert a1["n_days_url"] is None and a1["avg_sum_clicks_url"] is None
    assert (a1["total_n_days"], a1["avg_total_sum_clicks"]) == (2, 4.0)
    a2 = m[("AAA", 2)]
    assert (a2["n_days_homepage"], a2["total_n_days"], a2["avg_total_sum_clicks"]) == (1, 1, 1.0)
    assert (m[("AAA", 3)]["n_days_url"], m[("AAA", 3)]["avg_sum_clicks_url"]) == (1, 4.0)
    assert (m[("BBB", 1)]["total_n_days"], m[("BBB", 1)]["avg_total_sum_clicks"]) == (1, 6.0)


def test_batches_of_clicks_merge_into_the_features_of_all(spark, small, tmp_path):
    """Made-up batches with late and repeated days; the second comes twice and the third touches one presentation."""
    from vlepulse.streaming.jobs import FeatureStore

    batches = [CLICKS[:4], [*CLICKS[4:], ("AAA", "2013J", 1, 10, 200, 3), ("AAA", "2013J", 1, 10, 1, 4)],
               [("BBB", "2014B", 1, 20, -70, 1), ("BBB", "2014B", 1, 20, 5, 1)], [("AAA", "2013J", 9, 99, 1, 1)]]
    store = FeatureStore(spark, str(tmp_path), small["vle"])
    applied = [store.apply(spark.createDataFrame(batches[n], raw_schema("student_vle")), n) for n in (0, 1, 1, 2, 3)]
    assert applied == [True, True, False, True, True]
    rows = spark.createDataFrame([r for b in batches for r in b], raw_schema("student_vle"))
    want = activity.activity_features(rows, small["vle"])
    assert store.table().columns == want.columns
    assert_same_rows(store.table().collect(), want.collect())
    assert not (tmp_path / "spans" / "batch_id=2" / "code_module=AAA").exists()


def test_clean_and_encode_hand_worked(small):
    b = E.build_all(small)
    rows = {(r["code_module"], r["id_student"]): r for r in b.readable.collect()}
    assert set(rows) == {("AAA", 1), ("AAA", 2), ("BBB", 1)}
    caps = {r["column_name"]: r["cap"] for r in b.cleaned.caps.collect()}
    assert caps["studied_credits"] == pytest.approx(232.8)
    assert caps["n_days_homepage"] == pytest.approx(1.96)
    assert caps["avg_sum_clicks_homepage"] == pytest.approx(5.88)
    assert caps["n_days_quiz"] == pytest.approx(0.96)
    assert caps["avg_sum_clicks_quiz"] == pytest.approx(6.72)
    assert caps["n_days_url"] == 0 and caps["avg_sum_clicks_url"] == 0
    enc = {r["id_student"] * 10 + r["code_module"]: r for r in b.encoded.table.collect()}
    clicks = sorted(r["overall_total_clicks"] for r in enc.values())
    assert clicks == [1.0, 6.0, 8.0]
    codes = b.encoded.codes["final_result"]
    assert codes == {"Distinction": 0, "Pass": 1, "Withdrawn": 2}
    dv = {(r["code_module"], r["id_student"]): r["dv"] for r in b.encoded.table.collect()}
    assert dv == {(0, 1): 0, (0, 2): 1, (1, 1): 0}


def test_quarantine_and_typed_partition_the_log(small):
    typed = activity.typed_clicks(small["student_vle"], small["vle"]).count()
    bad = activity.quarantine_clicks(small["student_vle"], small["vle"]).collect()
    assert typed + len(bad) == len(CLICKS)
    assert [r["id_site"] for r in bad] == [99]


def test_odd_tables_build(spark, data_dir):
    t = read_catalog(spark, f"{data_dir}/odd")
    b = E.build_all(t)
    keys = b.readable.select("code_module", "code_presentation", "id_student")
    assert keys.count() == keys.distinct().count()
    assert b.readable.where("imd_band IS NULL").count() == 0


def test_day_sketches_are_never_shuffled(small):
    """Sketches of many enrolments would fill a task's memory; each task makes those of its own enrolments only."""
    from vlepulse.operators.approx import approx_active_days

    found = approx_active_days(small["student_vle"], small["vle"])
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("approx_count_distinct") < plan.index("REPARTITION_BY_COL")


def test_rollup_groups_the_log_by_numbers(spark, small):
    """Made-up clicks on far days, on sites of an unlisted type, and without a student or a day."""
    kinds = [*SITES, (30, "AAA", "2013J", "podcast", None, None)]
    rows = [*CLICKS, ("AAA", "2013J", 1, 30, 9, 8), ("AAA", "2013J", 1, 10, 2 ** 31 - 1, 1), ("AAA", "2013J", 1, 11, -2 ** 31, 1),
            ("AAA", "2013J", None, 10, 3, 1), ("AAA", "2013J", 2, 10, None, 5)]
    clicks = spark.createDataFrame(rows, "code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, "
                                         "date INT, sum_click INT")
    sites = spark.createDataFrame(kinds, raw_schema("vle"))
    got = activity.activity_features(clicks, sites)
    want = activity.pivot_spans(activity.activity_spans(activity.typed_clicks(clicks, sites)))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    exchanged = got._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "Aggregate [id_student" in exchanged and "Aggregate [code_module" not in exchanged


def test_repeated_clicks_on_known_and_unknown_sites(spark, small):
    """Made-up copies on a known site, on an unknown one and on one without a number; near copies do not count."""
    from vlepulse.operators.profiling import repeated_clicks

    rows = [*CLICKS, ("AAA", "2013J", 2, 99, 4, 9), ("AAA", "2013J", 2, 98, 4, 9), ("AAA", "2014J", 2, 99, 4, 9),
            *[("AAA", "2013J", 2, None, 4, 9)] * 3, *[("AAA", "2013J", 2, 10, None, 1)] * 2]
    clicks = spark.createDataFrame(rows, "code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, "
                                         "date INT, sum_click INT")
    found = repeated_clicks(clicks, small["vle"])
    assert found.first()[0] == 5
    log = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [_site" in x]
    assert log and "code_module" not in log[0].split("]")[0]
