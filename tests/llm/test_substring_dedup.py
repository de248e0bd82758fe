"""Repeated passages against a plain search of all windows."""

import random

from vlepulse.llm.substring_dedup import remove_repeated_passages


def brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def test_later_occurrences_go(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(str(rng.randrange(300)) for _ in range(n))
    passages = [words(n) for n in (19, 20, 21, 35, 80)]
    texts = [" \n".join([words(rng.randrange(30)), rng.choice(passages), words(rng.randrange(30)), rng.choice(passages)])
             for _ in range(80)]
    texts += [None, "", "a " * 25, "a b " * 40, "z " * 19, "y " * 20_000, texts[3], texts[3]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(6)
    wanted = brute_force(rows)
    found = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == wanted and len(found) == len(rows)
    for r in found:  # each path has the same words at its source
        for p in r.paths:
            own, source = (texts[i].split()[s:s + p["size"]] for i, s in ((r.doc_id, p.start), (p.source_id, p.source_start)))
            assert own == source and (p.source_id, p.source_start) < (r.doc_id, p.start)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "b"), (1, "b")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(docs).collect()) == [
        ("1", 0), ("1", 0), ("None", 29)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
