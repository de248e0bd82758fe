"""Exact deduplication by recursive partitioning: buckets of texts shrink until each fits a table in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from .batches import text_slices
from .storage import saved
from .words import SPACED

#: Bytes of text that a task compares at once. A bucket with more is partitioned again.
BUCKET_BYTES = 32_000_000
#: Bytes that a text takes besides its own.
ROW_BYTES = 100
#: How many buckets a bucket that is too large is dealt into by the next digits of the hash.
SPLIT = 16

_ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def without_spaces(texts: pa.Array) -> pa.Array:
    """The UTF-8 bytes of ``texts`` (no nulls) less all spaces and control characters 9 to 13."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    stays = SPACED[data]
    before = np.concatenate([[0], np.cumsum(stays)])[offsets - offsets[0]].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(before), pa.py_buffer(data[stays])])


def best_of_equals(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the best row with the same ``content``, and for each row the number of documents it speaks for.

    The rows meet in a hash table with open addressing, a dict, which compares complete contents. The best row has
    the most ``chars``, then the least ``id`` (null last), then the least ``rep``.
    """
    slots: dict[bytes, int] = {}
    group = np.array([slots.setdefault(text, len(slots)) for text in rows.column("content").to_pylist()], np.int64)
    keyed = rows.select(["chars", "id", "rep"]).append_column("group", pa.array(group))
    order = pc.sort_indices(keyed, [("group", "ascending"), ("chars", "descending"), ("id", "ascending"),
                                    ("rep", "ascending")]).to_numpy()
    best = order[np.searchsorted(group[order], np.arange(len(slots)))]
    return best[group], np.bincount(group, rows.column("n").to_numpy()).astype(np.int64)[group]


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                carry: list[str] | None = None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group the documents whose texts are equal once white space is deleted, and choose the one that stays.

    Returns the columns ``carry`` (by default the id) of every row with ``keep_id``, the id of the row that stays,
    ``group_size``, ``kept`` and ``text_sha256``, the digest of the text without white space. The row with the most
    characters stays, of those the one with the least id; of repeated rows, one stays. A carried column whose name
    equals a new one gives way to it.

    Each task first collapses the copies among the few megabytes of text that it holds, so that a text sends one copy
    of itself for each of them, however common it is. These are written, dealt into buckets by hash and compared whole.
    A bucket that doesn't fit ``bucket_bytes`` is dealt anew: by more digits of the hash, which parts different texts,
    once its rows have met in smaller groups, which collapses equal ones.

    A null text is an empty one. Null ids rank last. No documents give no rows. A text must fit in a task's memory.
    """
    carry = [c for c in ([id_column] if carry is None else carry) if c.lower() not in _ADDED]
    source = documents.select(*[documents[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(carry)],
                              documents[f"`{id_column}`"].alias("id"), documents[f"`{text_column}`"].alias("text"))
    id_type = source.schema["id"].dataType
    own = [StructField("rep", LongType()), StructField("first", BooleanType()), StructField("chars", LongType()),
           StructField("n", LongType())]
    held = StructType([*source.schema.fields[:-1], *own]).add("content", "binary")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(held)
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text").fill_null("")
                rows = pa.table({"id": part.column("id"), "chars": pc.utf8_length(texts).cast(pa.int64()),
                                 "rep": pa.array(np.arange(made, made + len(texts))), "n": pa.array(np.ones(len(texts))),
                                 "content": without_spaces(texts)})
                made += len(texts)
                best, n = best_of_equals(rows)
                first = pa.array(best == np.arange(len(best)))
                columns = [*part.columns[:-1], rows["rep"].take(pa.array(best)), first, rows["chars"], pa.array(n),
                           pc.if_else(first, rows["content"].combine_chunks(), None)]
                yield pa.Table.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns],
                                           schema=schema).to_batches()[0]

    rows = saved(source.mapInArrow(collapse, held), "texts-of-tasks")
    groups = _merged(rows.where("first").select("rep", "id", "chars", "n", "content"), id_type.simpleString(), bucket_bytes)
    found = rows.select(*[f"c{i}" for i in range(len(carry))], "rep", "first").join(groups, "rep")
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)], "keep_id", "group_size",
                        (F.col("first") & (F.col("rep") == F.col("into"))).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents less all but one of those with equal texts; see :func:`find_copies`."""
    names = {c: f"\x01{i}" for i, c in enumerate(documents.columns) if c.lower() in _ADDED}
    found = find_copies(documents.withColumnsRenamed(names), names.get(id_column, id_column),
                        names.get(text_column, text_column), [names.get(c, c) for c in documents.columns])
    return found.where("kept").select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in documents.columns])


def _merged(state: DataFrame, id_type: str, bucket_bytes: int) -> DataFrame:
    """Merge equal texts of different tasks: for each ``rep``, the one it goes ``into`` and what is known of its group."""
    schema = (f"rep long, into long, id {id_type}, chars long, n long, content binary, text_sha256 string, open boolean")

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        best, n = best_of_equals(rows)
        content, is_open = rows["content"].combine_chunks(), key[-1].as_py() > 1
        own = best == np.arange(len(best))
        if is_open:
            digests = pa.nulls(len(best), pa.string())
        else:
            known = {i: hashlib.sha256(content[i].as_buffer()).hexdigest() for i in np.flatnonzero(own).tolist()}
            digests = pa.array([known[i] for i in best.tolist()], pa.string())
        at = pa.array(best)
        return pa.table({
            "rep": rows["rep"], "into": rows["rep"].take(at), "id": rows["id"].take(at), "chars": rows["chars"].take(at),
            "n": pa.array(n), "content": pc.if_else(pa.array(own & is_open), content, pa.scalar(None, pa.binary())),
            "text_sha256": digests, "open": pa.array(np.full(len(best), is_open))})

    size = F.length("content") + ROW_BYTES
    buckets = 4 * ((state.agg(F.sum(size)).first()[0] or 0) // bucket_bytes) + 1
    rounds = []
    while True:
        dealt = state.withColumn("bucket", F.pmod(F.xxhash64("content"), F.lit(buckets)))
        # At most one such bucket for every 32 million bytes of text: a few bytes for each, fit to be broadcast.
        large = saved(dealt.groupBy("bucket").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
                      .where((F.col("bytes") > bucket_bytes) & (F.col("rows") > 3))
                      # With half as many parts as rows, some rows meet, so that rounds of equal texts come to an end.
                      .select("bucket", F.least(F.ceil(F.col("bytes") / bucket_bytes), F.floor(F.col("rows") / 2))
                              .alias("parts")), "large-buckets")
        if large.isEmpty():
            parted = dealt.withColumns({"part": F.lit(0), "parts": F.lit(1)})
        else:
            parted = dealt.join(F.broadcast(large), "bucket", "left").withColumns({
                "part": F.coalesce(F.pmod(F.xxhash64("rep"), F.col("parts")), F.lit(0)),
                "parts": F.coalesce("parts", F.lit(1))})
        merged = saved(parted.groupBy("bucket", "part", "parts").applyInArrow(merge, schema), "merged-texts")
        rounds.append(merged)
        if large.isEmpty():
            break
        state = merged.where("open and rep = into").select("rep", "id", "chars", "n", "content")
        buckets *= SPLIT
    columns = ["rep", "into", F.col("id").alias("keep_id"), F.col("n").alias("group_size"), "text_sha256"]
    known = rounds.pop().select(columns)
    while rounds:
        last = rounds.pop()
        later = known.withColumnsRenamed({"rep": "met", "into": "stays"})
        moved = last.where("open").select("rep", F.col("into").alias("met")).join(later, "met").select(
            "rep", F.col("stays").alias("into"), "keep_id", "group_size", "text_sha256")
        known = last.where("not open").select(columns).unionAll(moved)
    return known
