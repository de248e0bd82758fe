"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams, along randomly chosen paths."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from .batches import add_columns, whole_groups
from .components import connected_components
from .marks import with_marks
from .storage import saved
from .words import mixed, ngram_hashes, room, split_words

NGRAM, SIMILARITY = 5, 0.8
#: Sampled tokens per set, each the set's least n-gram in another order.
TOKENS = 64
#: Larger buckets are split again, at most to this depth, on so many tokens each time.
BUCKET, DEPTH, SPLITS = 400, 3, 2
#: Share of the pairs of just the wanted similarity that the runs together must find.
RECALL = 0.999
#: Rows of one bucket or cluster that a task compares at once; beyond it, tasks take pairs of such blocks.
BLOCK = 1500

_FACTORS = (mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair of this similarity has met in a last bucket with probability ``recall``."""
    meet = 1.0
    for _ in range(DEPTH - 1):
        meet = 1 - (1 - similarity * meet) ** SPLITS
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity * meet))


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``NGRAM`` words of each text, and where each text's begin.

    Words lie between white space. A text of fewer words has one n-gram with all of them; one without words has none.
    """
    words = split_words(texts)
    grams, left = ngram_hashes(words.hash, NGRAM), room(words.first)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    full = np.flatnonzero(left[:len(grams)] >= NGRAM)
    values, owners = [grams[full]], [owner[full]]
    for size in range(1, NGRAM):
        short = np.flatnonzero(np.diff(words.first) == size)
        if len(short):
            values.append(ngram_hashes(words.hash, size)[words.first[short]])
            owners.append(short)
    code = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(43)) | (np.concatenate(values) >> np.uint64(21)))
    first = np.searchsorted(code, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(43))
    return (code & np.uint64((1 << 43) - 1)).astype(np.int64), first


def _set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.append(np.uint64(0), np.cumsum(mixed(values.astype(np.uint64)), dtype=np.uint64))
    return mixed(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sketch(texts: pa.Array) -> list[pa.Array]:
    values, first = ngram_sets(texts)
    filled = np.flatnonzero(np.diff(first))
    tokens = np.zeros((len(texts), TOKENS), np.uint32)
    if len(filled):
        low = (mixed(values.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
        for i in range(TOKENS):
            tokens[filled, i] = np.minimum.reduceat(low * _FACTORS[i] + _SHIFTS[i], first[filled])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * TOKENS
    return [pa.array(_set_keys(values, first), mask=np.diff(first) == 0),
            pa.ListArray.from_arrays(offsets, tokens.view(np.int32).ravel())]


def _buckets(sets: DataFrame) -> DataFrame:
    """Send each set (``key``, ``tokens``) down its paths: one row for each last ``bucket`` that holds others, too."""
    runs = runs_needed()
    level = sets.select("key", F.posexplode(F.slice("tokens", 1, runs))).select(
        "key", F.xxhash64("pos", "col").alias("bucket"))
    out = None
    for depth in range(1, DEPTH + 1):
        level = saved(level, "bucket-paths")
        sizes = level.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        shared = level.join(sizes, "bucket")
        last = shared if depth == DEPTH else shared.where(F.col("size") <= BUCKET)
        last = last.select("key", "bucket")
        out = last if out is None else out.unionAll(last)
        large = shared.where(F.col("size") > BUCKET)
        if depth == DEPTH or large.isEmpty():
            return out
        places = [F.pmod(F.xxhash64("bucket", F.lit(i)), F.lit(TOKENS - runs)).cast("int") + runs for i in range(SPLITS)]
        level = large.join(sets.select("key", "tokens"), "key").select("key", F.explode(F.array(
            *[F.xxhash64("bucket", place, F.get("tokens", place)) for place in places])).alias("bucket"))
    raise AssertionError


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Add the row's ``block`` in its group and ``tasks``, in which it is compared: one for a whole group, or else one
    for each block of the group, ``across`` the two blocks if they differ."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks")).where("blocks > 1")
    dealt = rows.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    return dealt.withColumn("tasks", F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.when(F.col("blocks") == 1, F.col(group)).otherwise(
            F.xxhash64(group, F.least("block", other), F.greatest("block", other))).alias("task"),
        (other != F.col("block")).alias("across"))))


def _by_task(rows: DataFrame, compare: Callable, schema: str, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", size):
            yield from compare(table)

    rows = rows.select("*", F.inline("tasks")).drop("tasks")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _labels(near: np.ndarray) -> np.ndarray:
    """Component of each item, by its first item, for a stack of symmetric matrices of links."""
    labels = np.broadcast_to(np.arange(near.shape[-1], dtype=np.int32), near.shape[:-1]).copy()
    while True:
        new = np.minimum(labels, np.where(near, labels[..., None, :], np.int32(near.shape[-1])).min(-1))
        new = np.take_along_axis(new, new, -1)
        if (new == labels).all():
            return labels
        labels = new


def _alike(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare the sampled tokens within each bucket; link sets that may be similar enough, as few links as connect them."""
    task, key, block = (table.column(c).to_numpy() for c in ("task", "key", "block"))
    across = table.column("across").to_numpy()
    tokens = table.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
    least = int(TOKENS * SIMILARITY - 4 * math.sqrt(TOKENS * SIMILARITY * (1 - SIMILARITY)))
    starts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
    sizes = np.diff(np.append(starts, len(task)))
    for size in np.unique(sizes[sizes > 1]).tolist():
        some = starts[sizes == size]
        step = max(1, 2_000_000 // (size * size))
        for part in (some[i:i + step] for i in range(0, len(some), step)):
            rows = part[:, None] + np.arange(size)
            same = np.zeros((len(part), size, size), np.uint8)
            for i in range(TOKENS):
                own = tokens[rows, i]
                same += own[:, :, None] == own[:, None, :]
            near = same >= least
            if across[part].any():
                near &= ~across[rows][:, :, None] | (block[rows][:, :, None] != block[rows][:, None, :])
            root = np.take_along_axis(rows, _labels(near), 1)
            moved = root != rows
            yield pa.RecordBatch.from_arrays([pa.array(key[rows[moved]]), pa.array(key[root[moved]])], names=["a", "b"])


def _shared_counts(owner: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sets with common values: two set numbers and how many values they share. ``values`` differ between clusters."""
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    sizes = np.diff(np.append(starts, len(values)))
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(code: np.ndarray, count: np.ndarray | None = None) -> None:
        found, at = np.unique(code, return_inverse=True)
        codes.append(found)
        counts.append(np.bincount(at, count, len(found)).astype(np.int64))

    for size in np.unique(sizes[(sizes > 1) & (sizes <= 48)]).tolist():
        i, j = np.triu_indices(size, 1)
        some = starts[sizes == size]
        step = max(1, 4_000_000 // len(i))
        for part in (some[k:k + step] for k in range(0, len(some), step)):
            members = np.sort(owner[part[:, None] + np.arange(size)], 1)
            add((members[:, i] * n + members[:, j]).ravel())
    common = np.flatnonzero(sizes > 48)
    if len(common):
        at = np.concatenate([np.arange(starts[k], starts[k] + sizes[k]) for k in common])
        sets, local = np.unique(owner[at], return_inverse=True)
        column = np.repeat(np.arange(len(common)), sizes[common])
        total = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, len(common), 2048):
            inside = (column >= low) & (column < low + 2048)
            has = np.zeros((len(sets), min(2048, len(common) - low)), np.float32)
            has[local[inside], column[inside] - low] = 1
            total += has @ has.T
        i, j = np.nonzero(np.triu(total, 1))
        add(sets[i] * n + sets[j], total[i, j])
    code, at = np.unique(np.concatenate(codes), return_inverse=True)
    return code // n, code % n, np.bincount(at, np.concatenate(counts), len(code)).astype(np.int64)


def _linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Exact similarities within each cluster: each set's number of linked documents, and its root among links here."""
    keys = table.column("task").to_numpy()
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    bounds = [0]
    for start, size in zip(starts.tolist(), sizes.tolist()):  # clusters that fit together, large ones alone
        if start + size - bounds[-1] > BLOCK and start > bounds[-1]:
            bounds.append(start)
    for low, high in zip(bounds, [*bounds[1:], len(keys)]):
        part = table.slice(low, high - low).combine_chunks()
        ids = np.unique(np.column_stack([part.column(c).to_numpy() for c in ("task", "key")]), axis=0, return_index=True)[1]
        part = part.take(pa.array(ids)).combine_chunks()  # repeated documents bring their set once each
        task, key, block, members = (part.column(c).to_numpy() for c in ("task", "key", "block", "members"))
        grams = part.column("grams").combine_chunks()
        length = grams.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(key)), length)
        values = mixed(task.view(np.uint64))[owner] ^ mixed(grams.flatten().to_numpy().view(np.uint64))
        a, b, shared = _shared_counts(owner, values, len(key))
        good = shared >= SIMILARITY * (length[a] + length[b] - shared) - 1e-9
        good &= ~part.column("across").to_numpy()[a] | (block[a] != block[b])
        a, b = a[good], b[good]
        links = np.bincount(a, members[b], len(key)) + np.bincount(b, members[a], len(key))
        root = np.arange(len(key))
        while True:
            new = root.copy()
            np.minimum.at(new, a, root[b])
            np.minimum.at(new, b, root[a])
            new = new[new]
            if (new == root).all():
                break
            root = new
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(links.astype(np.int64)), pa.array(key[root]),
                                          pa.array(part.column("blocks").to_numpy() > 1)], names=["key", "links", "root", "split"])


def join_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

    Documents with equal sets count as one set. In each run, sets go to buckets by a token sampled from them; large
    buckets are split again on further tokens, and small ones are compared outright. There are as many runs as the
    target recall needs. Sets that may be similar form clusters, in which whole n-gram sets are compared exactly.
    Large buckets and clusters are dealt to tasks as pairs of blocks. Only counts and a few connecting links leave a
    task, never all pairs.

    Returns for each document the id column, ``links`` (number of linked documents, copies included), ``class_id``
    (least id of all that links connect, the own one if there are none), ``kept`` (true for one document of each
    class) and ``row_hash`` (of id and text). A null or empty text links to nothing. Repeated rows are documents of
    their own. Other columns are ignored.
    """
    source = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).withColumn(
        "row_hash", F.xxhash64("id", "text"))
    fields = [StructField("key", LongType()), StructField("tokens", ArrayType(IntegerType()))]
    rows = saved(add_columns(source, "text", fields, _sketch, ["id", "row_hash"]), "ngram-sketches")
    sets = saved(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("tokens").alias("tokens"), F.count("*").alias("members"),
        F.min(F.struct("id", "row_hash")).alias("least")), "ngram-sets")

    met = _in_blocks(_buckets(sets), "bucket").join(sets.select("key", "tokens"), "key")
    roots = connected_components(_by_task(met, _alike, "a long, b long", 20_000))
    clusters = saved(_in_blocks(saved(roots.select(F.col("node").alias("key"), F.col("root").alias("cluster")), "set-clusters"),
                                "cluster").join(sets.select("key", "members", "least.row_hash"), "key"), "clustered-sets")

    def whole_sets(texts: pa.Array) -> list[pa.Array]:
        values, first = ngram_sets(texts)
        return [pa.ListArray.from_arrays(first.astype(np.int32), values)]

    needed = with_marks(source.select("text", "row_hash"), "row_hash", clusters, "needed").where("needed").drop("needed")
    texts = needed.join(clusters, "row_hash")
    grams = add_columns(texts, "text", [StructField("grams", ArrayType(LongType()))], whole_sets,
                        ["key", "members", "block", "blocks", "tasks"])
    found = saved(_by_task(grams, _linked, "key long, links long, root long, split boolean", BLOCK), "linked-sets")

    joined = connected_components(found.where("split").select(F.col("key").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("key").agg(F.sum("links").alias("links"), F.min("root").alias("root")).join(
        joined.select(F.col("node").alias("key"), F.col("root").alias("joined")), "key", "left")
    return _per_document(rows, sets, linked).withColumnRenamed("id", id_column)


def _per_document(rows: DataFrame, sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Spread what was found for sets over their documents; the least document of a class names it and is kept."""
    known = sets.select("key", "members", "least").join(linked, "key", "left").select(
        "key", "least", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links"),
        F.coalesce("joined", "root", "key").alias("class"))
    named = known.join(known.groupBy("class").agg(F.min("least").alias("first")), "class").select("key", "links", "first")
    out = rows.select("id", "row_hash", "key").join(named, "key", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        (F.col("first").isNull() | (F.col("row_hash") == F.col("first.row_hash"))).alias("kept"), "row_hash")
    return out


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class of linked documents, the least by id, with all its columns.

    Rows repeated with the same id and text come out once.
    """
    found = saved(join_near_duplicates(documents).groupBy("row_hash").agg(F.first("kept").alias("kept"), F.count("*").alias("times")),
                  "found-rows").withColumnRenamed("row_hash", "\x01")
    hashed = documents.withColumn("\x01", F.xxhash64("doc_id", "text"))
    # Most documents stay and come once. They need no join, so their texts aren't shuffled.
    marked = with_marks(hashed, "\x01", found.where("NOT kept OR times > 1"), "\x02")

    def chosen(some: DataFrame) -> DataFrame:
        return marked.where(F.col("\x02")).join(some.select(F.col("\x01").alias("\x03")), F.col("\x01") == F.col("\x03"), "left_semi")

    out = marked.where(~F.col("\x02")).unionAll(chosen(found.where("kept AND times = 1")))
    repeated = found.where("kept AND times > 1")
    if not repeated.isEmpty():
        out = out.unionAll(chosen(repeated).dropDuplicates(["\x01"]))
    return out.drop("\x01", "\x02")
