"""Toxicity scores on held-out texts. The insults and all texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from vlepulse.llm.toxicity import bag_of_words, fit_toxicity, score_toxicity

SYLLABLES = ["ta", "ri", "mo", "len", "shu", "ga", "pe", "dor", "ni", "wis"]
INSULTS = ["zorblak", "grumphit", "vexqua"]


def made_up(rng, insult=None, size=60):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(size)]
    for _ in range(3 if insult else 0):
        words.insert(rng.randrange(size), insult)
    return " ".join(words)


def labelled(n, seed):
    rng = random.Random(seed)
    toxic = [i % 4 == 0 for i in range(n)]
    return [made_up(rng, rng.choice(INSULTS) if t else None) for t in toxic], np.array(toxic)


def test_held_out_and_disguised_insults():
    model = fit_toxicity(*labelled(400, 1))
    texts, toxic = labelled(400, 2)
    assert ((model.scores(pa.array(texts)) >= 0.5) == toxic).mean() > 0.98
    rng = random.Random(3)
    for spelled in ("z.o.r.b.l.a.k", "z o r b l a k", "ZORBLAK!!", "zorxblak", "grumph_it", "grumpphit", "vexquas"):
        assert model.scores(pa.array([made_up(rng, spelled)]))[0] > 0.5, spelled
    odd = model.scores(pa.array(["", " \n", "...", made_up(rng, size=100_000)]))
    assert np.isfinite(odd).all() and (odd[:3] < 0.5).all()


def test_a_few_wrong_labels_do_little_harm():
    texts, toxic = labelled(400, 5)
    fresh, truth = labelled(400, 6)
    for wrong in (1, 5, 10):
        told = toxic.copy()
        told[np.flatnonzero(toxic)[:wrong]] = False
        found = fit_toxicity(texts, told).scores(pa.array(fresh)) >= 0.5
        assert found[truth].mean() > 0.9 and found[~truth].mean() < 0.02, wrong


def test_words_are_cleaned_and_edged():
    bag = bag_of_words(pa.array(["A.b É,", "", "é ab"]))
    words = [bag.letters[s:e].tobytes().decode() for s, e in zip(bag.start, bag.start[1:])]
    assert [words[i] for i in bag.of] == [" ab ", " é ", " é ", " ab "] and bag.first.tolist() == [0, 2, 2, 4]
    bag = bag_of_words(pa.array(["a", " b c", "d e fg h", "i\n", "j"]))
    words = [bag.letters[s:e].tobytes().decode() for s, e in zip(bag.start, bag.start[1:])]
    assert [words[i].strip() for i in bag.of] == ["a", "bc", "de", "fg", "h", "i", "j"]


def test_tables(spark):
    texts, toxic = labelled(120, 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, None), (3, "", "x")],
                                 "doc_id long, text string, Toxicity string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] * 2 + [(7, None), (None, 1)],
                                   "doc_id long, toxic int")
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == 122 and all(0 <= r.toxicity <= 1 for r in rows)
    assert np.mean([(r.toxicity >= 0.5) == toxic[r.doc_id] for r in rows if r.text]) > 0.95
    assert {r.toxicity for r in score_toxicity(docs, labels.limit(0)).collect()} == {rows[0].toxicity * 0 + 1 / (1 + np.exp(3.0))}
    assert score_toxicity(docs.limit(0), labels).count() == 0
