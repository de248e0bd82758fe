"""Marking rows by their hash before a join."""

from pyspark.sql import functions as F

from vlepulse.llm.marks import with_marks
from vlepulse.llm.ngram_join import without_near_duplicates


def test_every_wanted_row_is_marked_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    marked = with_marks(rows, "hash", rows.where("id % 10 = 0"), "found")
    assert marked.columns == ["id", "hash", "found"]
    found = {r.id for r in marked.where("found").collect()}
    assert found >= set(range(0, 20_000, 10)) and len(found) < 2_100
    assert with_marks(rows, "hash", rows.limit(0), "found").where("found").count() == 0


def test_texts_that_stay_are_not_shuffled(spark):
    # Made-up texts, all different but for one pair.
    docs = spark.createDataFrame([(i, " ".join(str(i * 50 + j) for j in range(40))) for i in range(20)] + [(99, " ".join(map(str, range(40))))],
                                 "doc_id long, text string")
    kept = without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("LeftSemi") == 1
