"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .batches import text_slices
from .storage import saved
from .tokens import word_tokenizer

#: Tokens that a task holds while it fits their documents together.
CHUNK_TOKENS = 8_000_000
#: A sequence at least this full is finished; others are items of the next round.
NEARLY_FULL = 0.99
#: Groups of the earlier round that meet in one task of the next.
FAN_IN = 8


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, longest first, each into the fullest bin that still has room: bin and offset of each item.

    At most one bin is left no more than half full.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room they have left
    rooms, count = 0, 0  # bit r of rooms: some bin has r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - room
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, offsets


def _cut(keys: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int, end_id: int) -> pa.RecordBatch:
    """End each document with ``end_id`` and cut those over ``capacity``: a row per piece with its ids."""
    tokens = np.full(len(ids) + len(sizes), end_id, "<u4")
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(sizes + 1) - 1] = False
    tokens[inside] = ids
    counts = sizes // capacity + 1
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.minimum(sizes[document] + 1 - piece * capacity, capacity)
    ends = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "id": keys.take(pa.array(document)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * capacity),
        "length": pa.array(length),
        "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(tokens)])})


def pack_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize every document and pack all of them into as few sequences of ``capacity`` tokens as possible.

    Each task fits its documents together and finishes the nearly full sequences. The others meet as items in
    ever fewer tasks for further rounds of the same fitting. Since at most one sequence of a group is half empty,
    a group passes on only as many of its emptiest sequences as there were groups: others could gain nothing.

    Returns a row per piece: the id column, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence. A document
    ends with ``end_id``; only documents over ``capacity`` are cut. A null or empty text is the end id alone.
    ``tokenizer_path`` may name environment variables of the tasks.
    Repeated rows and null ids are packed like any other; other columns are ignored; no documents give no rows.
    """
    source = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        made = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def fitted() -> pa.RecordBatch:
            nonlocal made, held
            rows, held = pa.Table.from_batches(held).combine_chunks(), []
            lengths = rows["length"].to_numpy()
            bins, offsets = best_fit(lengths, capacity)
            fill = np.bincount(bins, lengths).astype(np.int64)
            for name, values in (("bin", bins + made), ("offset", offsets), ("fill", fill[bins])):
                rows = rows.append_column(name, pa.array(values))
            made += len(fill)
            return rows.to_batches()[0]

        for batch in batches:
            for part in text_slices(batch, "text"):
                held.append(_cut(part.column("id"), *tokenizer.encode(part.column("text").fill_null("")), capacity, end_id))
                if sum(pc.sum(h["length"]).as_py() for h in held) >= CHUNK_TOKENS:
                    yield fitted()
        if held:
            yield fitted()

    pieces = saved(source.mapInArrow(tokenize, f"id {id_type}, piece int, start long, length long, ids binary, "
                                               "bin long, offset long, fill long"), "packed-pieces")
    done = F.col("fill") >= int(capacity * NEARLY_FULL)
    moved = _merge_rounds(pieces.where(~done).select("bin", "fill").distinct(), capacity)
    whole = pieces.where(done).withColumn("sequence_id", F.col("bin"))
    merged = (pieces.where(~done).join(moved, "bin")
              .withColumn("offset", F.col("offset") + F.col("shift")))
    columns = [F.col("id").alias(id_column), "piece", "start", "length", "ids", "sequence_id", "offset"]
    return whole.select(columns).unionAll(merged.select(columns))


def _merge_rounds(bins: DataFrame, capacity: int) -> DataFrame:
    """Fit underfull bins together in ever fewer tasks: ``bin``, the ``sequence_id`` it joins and its ``shift`` there."""
    schema = "bin long, sequence_id long, shift long, fill long, `group` long, open boolean"
    state = bins.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"), "fill",
                        F.shiftright("bin", 32).alias("group"), F.lit(True).alias("open"))
    leaves = (state.agg(F.max("group")).first()[0] or 0) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        items = rows.groupby("sequence_id", sort=True)["fill"].first()
        chosen, offsets = best_fit(items.to_numpy(), capacity)
        fill = np.bincount(chosen, items.to_numpy()).astype(np.int64)
        first = np.full(len(fill), -1, np.int64)
        first[chosen[::-1]] = items.index.to_numpy()[::-1]
        at = items.index.get_indexer(rows["sequence_id"])
        emptiest = np.zeros(len(fill), bool)
        emptiest[np.argsort(fill, kind="stable")[:leaves]] = True
        going = emptiest & (fill < int(capacity * NEARLY_FULL))
        return pd.DataFrame({"bin": rows["bin"].to_numpy(), "sequence_id": first[chosen[at]],
                             "shift": rows["shift"].to_numpy() + offsets[at], "fill": fill[chosen[at]],
                             "group": rows["group"].to_numpy() // FAN_IN, "open": going[chosen[at]]})

    finished = []
    groups = leaves
    while True:
        state = saved(state.groupBy("group").applyInPandas(fit, schema), "packed-bins")
        if groups == 1:
            finished.append(state)
            break
        finished.append(state.where(~F.col("open")))
        state = state.where("open")
        groups = -(-groups // FAN_IN)
    out = finished[0]
    for more in finished[1:]:
        out = out.unionAll(more)
    return out.select("bin", "sequence_id", "shift")
