"""Shards: near equal bytes, gapless positions, few moves when the number of shards changes."""

import zlib
from collections import Counter, defaultdict

from vlepulse.llm.sharding import SLOTS, edited_map, latest_map, shard_documents


def test_shards_balance_and_grow_with_few_moves(spark):
    texts = ["é" * (i * 31 % 97) for i in range(3000)] + [None, "", "x" * 3000]
    docs = spark.createDataFrame([(i % 2990 if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, size string")
    placed, first = shard_documents(docs, 8)
    rows = placed.collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (i % 2990 if i else None, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts))
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assert all(sorted(r.position for r in own) == list(range(len(own))) for own in by_shard.values())
    again, second = shard_documents(docs, 9, first)
    assert second.first().version == 2 and second.count() == SLOTS
    was, now = latest_map(first)[1], latest_map(first.unionAll(second))[1]
    assert sum(was[s] != now[s] for s in was) < SLOTS / 5
    assert {now[s] for s in was if was[s] != now[s] and now[s] != 8} <= set(range(8))


def test_map_edits():
    even = edited_map({}, {}, 4)
    assert len(even) == SLOTS
    kept = edited_map(even, {s: 10 for s in range(SLOTS)}, 4)
    fewer = edited_map(kept, {s: 10 for s in range(SLOTS)}, 3)
    assert set(fewer.values()) == {0, 1, 2} and all(fewer[s] == kept[s] for s in kept if kept[s] < 3)
    hot = edited_map({}, {0: 10**9, **{s: 5 for s in range(1, SLOTS)}}, 4)
    assert sum(hot[s] == hot[0] for s in range(1, SLOTS)) == 0


def test_no_documents(spark):
    placed, mapping = shard_documents(spark.createDataFrame([], "doc_id long, text string"), 8)
    assert placed.count() == 0 and mapping.count() == SLOTS
