"""Resampling: exact share, weights that follow the target, the same draw each time. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from vlepulse.llm import importance_resampling
from vlepulse.llm.importance_resampling import ngram_cells, resample


def corpus():
    rng = random.Random(2)
    clean = [" ".join(rng.choices("ta ri mo len shu ga pe".split(), k=40)) for _ in range(300)]
    noisy = [" ".join(w + "!!" for w in rng.choices("ta ri mo len shu ga pe".split(), k=40)) for _ in range(100)]
    return [(i, t, "x") for i, t in enumerate(clean + noisy)]


def test_draws_follow_the_target(spark, monkeypatch):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, draw string").repartition(4)
    target = spark.createDataFrame([(i,) for i in range(0, 300, 3)] * 2 + [(None,)], "doc_id long")
    drawn = resample(docs, target, share=0.7)
    ids = sorted(r.doc_id for r in drawn.collect())
    assert len(ids) == 280 and max(ids) < 300
    assert drawn.columns == ["doc_id", "text", "log_weight", "draw"]
    monkeypatch.setattr(importance_resampling, "EXACT_ROWS", 5)
    assert ids == sorted(r.doc_id for r in resample(docs.repartition(7), target, share=0.7).collect())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    drawn = resample(docs, nobody, share=1.0).collect()
    assert len(drawn) == 5 and {r.log_weight for r in drawn} == {0.0}
    assert resample(docs.limit(0), nobody).count() == 0


def test_cells_count_tokens_and_pairs_in_each_text():
    owner, cells = ngram_cells(pa.array(["Ab ab!! x", "", "ab", "!!"]))
    assert np.bincount(owner, minlength=4).tolist() == [7, 0, 1, 1]
    assert cells[owner == 2][0] in cells[owner == 0] and cells[owner == 3][0] in cells[owner == 0]
