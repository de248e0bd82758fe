"""Reading CSV: folders of unknown tables, and typed ingest with malformed lines. All files are made up for the tests."""

from pyspark.sql import types as T

from vlepulse.sources.catalog import load_csv_folder
from vlepulse.sources.csv import ingest_csv
from vlepulse.sources.tables import write_table


def test_folder_of_unknown_tables(spark, tmp_path):
    (tmp_path / "Marks.csv").write_text('id,score,note,empty,big,day\n1,1.5,"a, ""b""",,9223372036854775808,-3\n'
                                        "2,NA,NaN,null,1,+4\n,2e3, x,,2,\n", encoding="utf-8")
    parts = tmp_path / "my-parts.csv"
    parts.mkdir()
    (parts / "part-0.csv").write_text("größe\n1\n", encoding="utf-8")
    (parts / "part-1.csv").write_text("größe\n1d\nNA\n", encoding="utf-8")
    (tmp_path / "bare.csv").write_text("a,b\n")
    (tmp_path / "notes.txt").write_text("id\n1\n")
    catalog = load_csv_folder(spark, str(tmp_path))
    assert sorted(map(tuple, catalog.columns.collect())) == [
        ("Marks", "big", 5, "DOUBLE", 3, 0), ("Marks", "day", 6, "BIGINT", 3, 1), ("Marks", "empty", 4, "STRING", 3, 3),
        ("Marks", "id", 1, "BIGINT", 3, 1), ("Marks", "note", 3, "STRING", 3, 1), ("Marks", "score", 2, "DOUBLE", 3, 1),
        ("bare", "a", 1, "STRING", 0, 0), ("bare", "b", 2, "STRING", 0, 0), ("my-parts", "größe", 1, "STRING", 3, 1)]
    assert sorted(map(tuple, spark.sql("select id, note, day from Marks").collect()), key=str) == [
        (1, 'a, "b"', -3), (2, None, 4), (None, " x", None)]
    assert spark.table("`my-parts`").count() == 3
    assert load_csv_folder(spark, str(parts / "none")).tables == {}


def test_malformed_lines_are_set_aside(spark, tmp_path):
    schema = T._parse_datatype_string("id BIGINT, day INT, name STRING")
    (tmp_path / "in.csv").write_text("id,day,name\n1,2,a\nx,2,b\n3,1.5,c\n4,5\n5,6,d,e\n6,NA,\n7,99999999999,f\n")
    result = ingest_csv(spark, str(tmp_path / "in.csv"), schema)
    assert sorted(map(tuple, result.typed.collect())) == [(1, 2, "a"), (6, None, None)]
    assert sorted((r.line, r.reason) for r in result.quarantine.collect()) == [
        ("3,1.5,c", "unparsable:day"), ("4,5", "field_count"), ("5,6,d,e", "field_count"),
        ("7,99999999999,f", "unparsable:day"), ("x,2,b", "unparsable:id")]


def test_written_csv_turns_arrays_into_json(spark, tmp_path):
    rows = spark.createDataFrame([(1, ["a", "b"], None)], "id INT, names ARRAY<STRING>, note STRING")
    write_table(rows, str(tmp_path / "out.csv"), "csv")
    back = load_csv_folder(spark, str(tmp_path)).tables["out"]
    assert [tuple(r) for r in back.collect()] == [(1, '["a","b"]', None)]
