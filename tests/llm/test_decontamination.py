"""Benchmark passages against a search of every window by plain loops."""

import random
import re

from vlepulse.llm.decontamination import find_benchmark_passages, without_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        own = words_of(other)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, sorted(found)


def test_every_shared_window_is_found(spark):
    random.seed(3)
    some = lambda n: " ".join(random.choice(["a", "B", "c9", "é"]) for _ in range(n))
    items = [(i, some(random.choice([0, 1, 4, 8, 10, 12, 30]))) for i in range(25)] + [(3, "q r"), (77, None), (None, "a")]
    items = [i for i in items if len(words_of(i[1])) != 1]
    texts = [some(random.randint(0, 60)) for _ in range(120)]
    texts += [some(20) + ", " + (items[i % 25][1] or "").upper() + "! " + some(5) for i in range(50)] + [None, "", "q. R", "q"]
    docs = spark.createDataFrame([(i % 100, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, N_WORDS string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    items = [i for i in items if None not in i]
    for block in (1_000_000, 100):
        for row in find_benchmark_passages(docs, bench, block_chars=block).collect():
            n, hit, found = brute_force(row.text, items)
            assert (row.n_words, row.hit_items) == (n, found)
            assert [i for s in row.hit_spans for i in range(s.start, s.end)] == sorted(hit)
    clean = without_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(str(r.text) for r in clean.collect()) == sorted(str(t) for t in texts if not brute_force(t, items)[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, bench).collect()] == [(1, "a b", 2, [], [])]
    assert find_benchmark_passages(docs.limit(0), bench).count() == 0
