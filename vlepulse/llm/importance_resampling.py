"""Resampling raw documents towards a target by the ratio of two hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField

from .batches import add_columns, text_slices
from .storage import saved
from .words import byte_table, ngram_hashes, split_words

#: Cells that single tokens and pairs of neighbours are hashed into.
CELLS = 1 << 14
#: Target documents that the target model is fitted on, at most.
TARGET_SAMPLE = 10_000
#: Share of the raw documents to draw.
SHARE = 0.85
#: Rows near the threshold that are looked at one by one.
EXACT_ROWS = 10_000

_SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
_LETTERS = byte_table(_SIGNS + "".join(map(chr, [*range(33), 127])))
_MARKS = np.zeros(256, bool)
_MARKS[list(_SIGNS.encode())] = True


def ngram_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the cell of each token and of each pair of neighbours. Runs of letters and of signs are tokens."""
    parts = [split_words(texts, table) for table in (_LETTERS, _MARKS)]
    start = np.concatenate([p.start for p in parts])
    order = np.argsort(start, kind="stable")
    hashes = np.concatenate([p.hash for p in parts])[order]
    owner = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(p.first)) for p in parts])[order]
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    cells = np.append(hashes, ngram_hashes(hashes, 2)[pairs]) % np.uint64(CELLS)
    return np.append(owner, owner[pairs]), cells.astype(np.int64)


def _cell_counts(documents: DataFrame) -> np.ndarray:
    """Occurrences of each cell over all texts: each task sums up its own, so that only ``CELLS`` numbers each move."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                total += np.bincount(ngram_cells(part.column("text").fill_null(""))[1], minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS)), pa.array(total)], names=["cell", "n"])

    rows = documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    counts = np.zeros(CELLS)
    for cell, n in rows:
        counts[cell] = n
    return counts


def _threshold(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting in ever narrower ranges; few values ever reach the driver."""
    low, high, above = float("-inf"), float("inf"), 0
    while True:
        inside = rows.where((F.col(column) > low) & (F.col(column) <= high))
        n = inside.count()
        if n <= EXACT_ROWS:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - above - 1]
        place = 1 - (k - above) / n
        ends = [min(1.0, max(0.0, place + step)) for step in (-1e-4, 1e-4)]
        a, b = inside.agg(F.percentile_approx(column, ends, F.lit(100_000))).first()[0]
        beyond = inside.where(F.col(column) > b).count()
        if a >= b or beyond >= k - above or beyond + inside.where(
                (F.col(column) > a) & (F.col(column) <= b)).count() < k - above:
            return b
        low, high, above = a, b, above + beyond


def _gumbel(*columns: str) -> Column:
    """Gumbel noise from a hash, so that a repeated run draws the same documents."""
    uniform = (F.pmod(F.xxhash64(*columns, F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(documents: DataFrame, target_ids: DataFrame, share: float = SHARE,
             target_sample: int = TARGET_SAMPLE) -> DataFrame:
    """Draw a ``share`` of the documents without replacement, with weights that follow the target.

    One model of hashed tokens and neighbouring pairs is fitted to all documents, another to those whose ids are in
    ``target_ids`` (at most ``target_sample``, chosen by hash). The logarithm of a document's weight is the sum of the
    log ratios of its n-grams; with Gumbel noise added, the largest values are the sample.

    Returns the drawn rows with all their columns, ``log_weight`` and ``draw`` (the value compared). Null and empty
    texts have weight one. Rows that tie with the last drawn are drawn, too, as repeated rows do. Without target
    documents all weights are one. Columns with the new names give way.
    """
    chosen = target_ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_sample)
    target = _cell_counts(documents.join(F.broadcast(chosen), "doc_id", "left_semi"))
    raw = _cell_counts(documents)
    smooth = 0.5
    ratio = np.log((target + smooth) / (target.sum() + smooth * CELLS)) - np.log((raw + smooth) / (raw.sum() + smooth * CELLS))
    shared = documents.sparkSession.sparkContext.broadcast(ratio if target.sum() else np.zeros(CELLS))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        owner, cells = ngram_cells(texts)
        return [pa.array(np.bincount(owner, shared.value[cells], len(texts)))]

    source = documents.drop("log_weight", "draw")
    row = add_columns(source.select(F.struct("*").alias("row"), "text"), "text", [StructField("log_weight", DoubleType())],
                      weigh, ["row"])
    drawn = saved(row.withColumn("draw", F.col("log_weight") + _gumbel("row.doc_id", "row.text")), "weighed-documents")
    k = round(share * drawn.count())
    if k == 0:
        return drawn.limit(0).select("row.*", "log_weight", "draw")
    return drawn.where(F.col("draw") >= _threshold(drawn, "draw", k)).select("row.*", "log_weight", "draw")
