"""Exact deduplication against a comparison of all texts at once."""

import hashlib
import random
import re

import pytest

from vlepulse.llm.exact_dedup import find_copies, without_copies


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), key))
    out = []
    for key, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[bare])[1]
        out.append((key, keep, len(groups[bare]), key == keep, hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("bucket_bytes", [32_000_000, 3000])
def test_groups_equal_those_of_one_table(spark, bucket_bytes):
    rng = random.Random(3)
    texts = ["", " ", None, "a b", "ab", "a\nb ", "é x", "éx", "x" * 5000, "x" * 4999 + " x"]
    texts += ["common  passage"] * 150 + ["common passage"] * 150
    texts += ["".join(rng.choices("ab \t", k=rng.randint(0, 9))) for _ in range(400)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = find_copies(docs, bucket_bytes=bucket_bytes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_one_of_repeated_rows_stays_with_its_columns(spark):
    rows = [("b", "same", 1.5), ("b", "same", 1.5), ("a", "sa me", None), (None, "other", 0.0), (None, None, 2.0)]
    docs = spark.createDataFrame(rows, "name string, body string, kept double").repartition(3)
    left = without_copies(docs, "name", "body")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([("a", "sa me", None), (None, "other", 0.0), (None, None, 2.0)],
                                                                 key=str)


def test_no_documents(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
