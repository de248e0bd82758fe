"""Fingerprints against comparisons of whole paragraph lists."""

import random

from pyspark.sql import functions as F

from vlepulse.llm.fingerprints import fingerprint, likeness, lookup_table, paragraph_digests, read_fingerprint, recovered


def test_likeness_is_that_of_the_paragraph_sets(spark):
    rng = random.Random(6)
    lines = lambda n: [str(rng.randrange(400)) for _ in range(n)]
    pairs = [("", ""), (None, ""), ("a\nb\na", "b\na"), ("a", None)]
    for size in (1, 5, 20, 60, 300):
        for changed in (0, 1, 4, size):
            left = lines(size)
            right = left[changed:] + lines(changed)
            pairs.append(("\n".join(left), "\n".join(right)))
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string").select(
        "id", paragraph_digests(F.col("a")).alias("a"), paragraph_digests(F.col("b")).alias("b")).select(
        "*", lookup_table(F.col("a")).alias("ta"), lookup_table(F.col("b")).alias("tb"))
    near = likeness(*map(F.col, ("a", "b", "ta", "tb")))
    out = rows.select("id", "a", "b", near.alias("near"), fingerprint(F.col("ta")).alias("fa"), fingerprint(F.col("tb")).alias("fb"))
    stored = recovered(read_fingerprint(F.col("fa")), read_fingerprint(F.col("fb")))
    for r in out.withColumn("only", stored).collect():
        a, b = ({line for line in (t or "").split("\n") if line} for t in pairs[r.id])
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12
        assert (r.fa == r.fb) == (a == b)
        if r.only is not None:  # the stored texts alone either tell the differing digests or fail
            assert (set(r.only.left), set(r.only.right)) == (set(r.a) - set(r.b), set(r.b) - set(r.a))
        assert r.only is not None or len(a ^ b) > 40


def test_half_edited_single_lines_stay_alike(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(size)) for size in (12, 30, 100, 700) for _ in range(10)]
    texts += [" ".join([word()] * size) for size in (30, 900)]
    half = lambda text, other: text[:len(text) // 2 + 1] + other[:len(text) // 2]
    rows = [(i, t, half(t, texts[i - 1]), texts[i - 1]) for i, t in enumerate(texts)]
    columns = ("text", "edited", "other")
    digests = spark.createDataFrame(rows, "id int, text string, edited string, other string").select(
        *[paragraph_digests(F.col(c)).alias(c) for c in columns])
    tables = digests.select("*", *[lookup_table(F.col(c)).alias(f"{c}_table") for c in columns])
    out = tables.select(*[likeness(*map(F.col, ("text", c, "text_table", f"{c}_table"))).alias(c) for c in columns[1:]]).collect()
    assert min(r.edited for r in out) > 0.1 and max(r.other for r in out) < 0.05
