"""Near-duplicate links against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from vlepulse.llm import ngram_join
from vlepulse.llm.components import connected_components
from vlepulse.llm.ngram_join import join_near_duplicates, runs_needed, without_near_duplicates


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9
    links = [[j for j in range(len(rows)) if j != i and near(sets[i], sets[j])] for i in range(len(rows))]
    classes = list(range(len(rows)))
    for _ in rows:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(rows))]
    return [(rows[i][0], len(links[i]), rows[classes[i]][0]) for i in range(len(rows))]


def corpus():
    rng = random.Random(5)
    words = lambda n: [str(rng.randrange(500)) for _ in range(n)]
    rows, passage = [], words(30)
    for size in (1, 3, 5, 8, 40, 120, 300):
        for _ in range(4):
            base = words(size)
            for copy in range(rng.choice([1, 2, 6, 12])):
                text = base.copy()
                for _ in range(rng.choice([0, 0, 1, 2, size // 40 + 1]) if copy else 0):
                    text[rng.randrange(size)] = str(rng.randrange(500))
                rows.append(" ".join(text))
    rows += [" ".join(words(60) + passage + words(60)) for _ in range(30)]
    return [*enumerate(rows), *enumerate([None, "", " \n", "last " * 50_000], len(rows))]


@pytest.mark.parametrize("small", [False, True])
def test_links_and_classes(spark, monkeypatch, small):
    if small:  # so that these few rows go through deeper paths and pairs of blocks
        monkeypatch.setattr(ngram_join, "BUCKET", 3)
        monkeypatch.setattr(ngram_join, "BLOCK", 4)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, links string").repartition(5)
    found = join_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.links, r.class_id) for r in found) == sorted(brute_force(rows))
    assert Counter(r.class_id for r in found if r.kept) == Counter({r.class_id for r in found})


def test_one_of_each_class_stays(spark):
    text = " ".join(map(str, range(100)))
    rows = [(5, text, "a"), (3, text + " x", "b"), (3, text + " x", "b"), (3, "other one", "c"), (None, "q r", "d"), (9, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, times string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.times for r in kept.collect()) == ["b", "c", "d", "e"]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_and_runs(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (199, 200)]
    rng.shuffle(edges)
    roots = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, roots)) == sorted([(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 140)]
                                               + [(199, 199), (200, 199)])
    assert runs_needed() == 5
