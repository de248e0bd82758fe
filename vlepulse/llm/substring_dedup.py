"""Removing long word sequences that an earlier document, or the same one further up, already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .batches import add_columns, text_slices, whole_groups
from .words import among, mixed, ngram_hashes, room, split_words, winnowed

#: Words of an edge, the shortest sequence that counts as repeated; words of the gram that stands for it at first.
EDGE, GRAM = 20, 10
#: Rows of one key range that a task looks at together.
ROWS = 200_000

PATHS = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "size", "source_id", "source_start")]))
_PIECE = "id long, row_hash long, start long, size long, source_id long, source_start long"


def _owners(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams that stand for a text's edges. Those repeated within some texts at hand are ``known`` to be repeated
    for all rows but one, which tells the other tasks."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            least = winnowed(words.hash, EDGE, GRAM)
            grams = ngram_hashes(words.hash, GRAM)
            places = np.zeros(len(least), np.uint8)  # where in its edge the gram is, more than once in periodic texts
            for shift in range(EDGE - GRAM + 1):
                places += grams[shift:len(least) + shift] == least
            whole = np.flatnonzero(room(words.first)[:len(least)] >= EDGE)
            least, owner, places = least[whole], _owners(words.first)[whole], places[whole]
            new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))[:len(least)])
            times = 1 + (np.diff(np.append(new, len(least))) > EDGE - GRAM + 1)
            if len(new):
                times = np.maximum(times, np.maximum.reduceat(places, new))
            gram, owner = least[new].view(np.int64), owner[new]
            _, at = np.unique(gram, return_inverse=True)
            here = np.bincount(at, times)[at] if len(at) else np.zeros(0)
            _, one = np.unique(gram, return_index=True)
            _, pair = np.unique(mixed(gram.view(np.uint64)) + owner.astype(np.uint64), return_index=True)
            known = pair[here[pair] > 1]
            rows = np.append(one, known)
            told = np.append(np.zeros(len(one), np.int64), np.ones(len(known), np.int64))
            ids, hashes = (part.column(c).take(pa.array(owner[rows])) for c in ("id", "row_hash"))
            spread = mixed(gram[rows].view(np.uint64) ^ mixed(ids.to_numpy(False).view(np.uint64))).view(np.int64)
            route = np.where(told == 1, spread, gram[rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array(route), pa.array(np.where(told == 1, gram[rows], 0)), ids, hashes, pa.array(told), pa.array(here[rows].astype(np.int64))],
                names=["route", "gram", "id", "row_hash", "known", "times"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the grams of which there is more than one."""
    for table in whole_groups(batches, "route", ROWS):
        known, times = table.column("known").to_numpy(), table.column("times").to_numpy()
        _, at = np.unique(table.column("route").to_numpy(), return_inverse=True)
        total = np.bincount(at, np.where(known == 1, 0, times))
        keep = pa.array((known == 1) | (total[at] > 1) & (times == 1))
        gram = np.where(known == 1, table.column("gram").to_numpy(), table.column("route").to_numpy())
        out = table.select(["id", "row_hash"]).append_column("gram", pa.array(gram)).filter(keep)
        yield from out.combine_chunks().to_batches()


def _earliest(order: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by edge and then order, and for each the position of the first with its edge."""
    at = np.lexsort((order, edge))
    new = np.append(True, edge[at][1:] != edge[at][:-1])[:len(at)]
    return at, at[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(at) else at


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges with a repeated gram. Of equal ones at hand only the earliest goes on; the others, already known to be
    repeated, leave as paths."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(part.column("text"))
            least = winnowed(words.hash, EDGE, GRAM)
            owner = _owners(words.first)
            grams = part.column("grams")
            listed = _owners(np.append(0, np.cumsum(grams.value_lengths().to_numpy(False))))
            tagged = lambda gram, text: mixed(gram ^ mixed(text.astype(np.uint64) + np.uint64(1)))
            wanted = np.unique(tagged(grams.flatten().to_numpy().view(np.uint64), listed))
            at = np.flatnonzero((room(words.first)[:len(least)] >= EDGE) & among(tagged(least, owner[:len(least)]), wanted))
            edge, owner = ngram_hashes(words.hash, EDGE)[at].view(np.int64), owner[at]
            start = at - words.first[owner]
            ids, hashes = (part.column(c).to_numpy(False) for c in ("id", "row_hash"))
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((hashes, ids))] = np.arange(len(ids))
            sorted_at, source = _earliest((rank[owner] << 32) + start, edge)
            first = sorted_at[sorted_at == source]
            later = sorted_at != source
            back = np.argsort(sorted_at[later])
            later, source = sorted_at[later][back], source[later][back]
            new = np.append(True, (np.diff(later) != 1) | (np.diff(source) != 1) | (np.diff(owner[later]) != 0)
                            | (np.diff(start[later]) != 1) | (np.diff(owner[source]) != 0))[:len(later)]
            begin = np.flatnonzero(new)
            size = np.diff(np.append(begin, len(later)))
            rows, source = np.append(first, later[begin]), np.append(first, source[begin])
            size = np.append(np.zeros(len(first), np.int64), size)
            spread = mixed(edge[rows].view(np.uint64) ^ mixed(ids[owner[rows]].view(np.uint64))).view(np.int64)
            route = np.where(size == 0, edge[rows], spread)
            path = size > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(a) for a in (route, ids[owner[rows]], hashes[owner[rows]], start[rows], size,
                                       ids[owner[source]] * path, start[source] * path)],
                names=["route", "id", "row_hash", "start", "size", "source_id", "source_start"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All edges but the earliest of each kind, and the paths already known."""
    names = ["id", "row_hash", "start", "size", "source_id", "source_start"]
    for table in whole_groups(batches, "route", ROWS):
        route, ids, hashes, start, size = (table.column(c).to_numpy() for c in ("route", *names[:4]))
        single = np.flatnonzero(size == 0)
        at = single[np.lexsort((start[single], hashes[single], ids[single], route[single]))]
        new = np.append(True, route[at][1:] != route[at][:-1])[:len(at)]
        source = at[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(at) else at
        same = (ids[at] == ids[source]) & (hashes[at] == hashes[source]) & (start[at] == start[source])
        at, source = at[~same], source[~same]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (
            ids[at], hashes[at], start[at], np.ones(len(at), np.int64), ids[source], start[source])], names=names)
        yield from table.filter(pa.array(size > 0)).select(names).combine_chunks().to_batches()


def _kept_texts(texts: pa.Array, pieces: pa.Array) -> list[pa.Array]:
    """Number of words and of removed ones, the other words joined by spaces, and the repeated paths of each text."""
    words = split_words(texts)
    owner = _owners(np.append(0, np.cumsum(pieces.value_lengths().fill_null(0).to_numpy(False))))
    start, size, source_id, source_start = (pa.compute.struct_field(pieces.flatten(), i).to_numpy(False).astype(np.int64) for i in range(4))
    order = np.lexsort((start, owner))
    owner, start, size, source_id, source_start = (a[order] for a in (owner, start, size, source_id, source_start))
    covered = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(covered, words.first[owner] + start, 1)
    np.add.at(covered, words.first[owner] + start + size + EDGE - 1, -1)
    gone = np.cumsum(covered)[:-1] > 0
    text_of = _owners(words.first)
    kept = np.flatnonzero(~gone)
    last = np.append(text_of[kept][1:] != text_of[kept][:-1], True)[:len(kept)]
    length = words.end[kept] - words.start[kept] + ~last
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    data = words.data[np.minimum(np.arange(total) + np.repeat(words.start[kept] - (ends - length), length), len(words.data) - 1)]
    data[(ends - 1)[~last]] = 32
    offsets = np.append(0, np.cumsum(np.bincount(text_of[kept], length, len(texts)))).astype(np.int32)
    n_words, n_removed = np.diff(words.first), np.bincount(text_of, gone, len(texts)).astype(np.int64)
    joins = (np.diff(owner) == 0) & (start[1:] == start[:-1] + size[:-1]) & (source_id[1:] == source_id[:-1]) & (
        source_start[1:] == source_start[:-1] + size[:-1]) if len(owner) else np.zeros(0, bool)
    begin = np.flatnonzero(np.append(True, ~joins)[:len(owner)])
    long = np.add.reduceat(size, begin) + EDGE - 1 if len(begin) else size
    paths = pa.StructArray.from_arrays([pa.array(a) for a in (start[begin], long, source_id[begin], source_start[begin])],
                                       names=[f.name for f in PATHS.elementType])
    firsts = np.searchsorted(owner[begin], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(n_words), pa.array(n_removed),
            pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)),
            pa.ListArray.from_arrays(pa.array(firsts), paths)]


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``EDGE`` words which also starts earlier in the corpus.

    Runs of ``EDGE`` words are the edges of a De Bruijn graph over word sequences. A first join finds the sampled grams
    that occur more than once, so that only edges which can be repeated are compared at all. Each edge keeps the
    coordinates of its earliest occurrence, and edges that follow one another in both places are compacted into one
    path. Equal edges in a task's texts are reduced to one before the shuffle, so that a passage that many documents
    share does not gather in one task.

    Earlier means a smaller id, then the same document further up; null ids come first. Returns the id column,
    ``n_words``, ``n_removed``, ``kept_text`` (other words joined by a space) and ``paths`` (``start`` and ``size`` in
    words, with ``source_id`` and ``source_start`` of an earlier occurrence). A null text has no words. Rows repeated
    with the same id and text count as one document and come out once each. Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    lowest = F.lit(-(1 << 63))
    ids = documents.select(F.coalesce(F.col(f"`{id_column}`").cast("long"), lowest).alias("id"))
    repeat = not ids.groupBy("id").count().where("count > 1").isEmpty()
    source = documents.select(  # only where ids repeat does it take a hash to tell documents apart
        F.coalesce(F.col(f"`{id_column}`").cast("long"), lowest).alias("id"),
        (F.xxhash64(text) if repeat else F.lit(0).cast("long")).alias("row_hash"), text.alias("text"))
    keys = ["id", "row_hash"] if repeat else ["id"]
    grams = source.mapInArrow(_grams, "route long, gram long, id long, row_hash long, known long, times long")
    repeated = grams.repartition("route").sortWithinPartitions("route").mapInArrow(
        _repeated, "id long, row_hash long, gram long")
    listed = repeated.groupBy(keys).agg(F.collect_set("gram").alias("grams"))
    edges = source.join(listed, keys).select("id", "row_hash", "text", "grams").mapInArrow(
        _edges, f"route long, {_PIECE}")
    later = edges.repartition("route").sortWithinPartitions("route").mapInArrow(_later, _PIECE)
    pieces = later.groupBy(keys).agg(F.collect_set(F.struct(
        "start", "size", "source_id", "source_start")).alias("pieces"))
    whole = source.join(pieces, keys, "left")
    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()),
              StructField("kept_text", StringType()), StructField("paths", PATHS)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                made = _kept_texts(part.column("text"), part.column("pieces"))
                yield pa.RecordBatch.from_arrays([part.column("id"), *made], names=["id", *[f.name for f in fields]])

    out = whole.select("id", "text", "pieces").mapInArrow(cut, StructType([StructField("id", LongType()), *fields]))
    return out.withColumn("id", F.nullif("id", lowest)).withColumnRenamed("id", id_column)
