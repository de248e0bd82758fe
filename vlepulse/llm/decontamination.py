"""Finding passages of benchmark items in training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .batches import add_columns
from .storage import saved
from .words import ALPHANUMERIC, among, ngram_hashes, room, split_words, winnowed

#: Consecutive words that make a hit; a shorter item counts as a whole.
WINDOW = 10
#: Words of a fingerprinted gram. Any shared window holds WINDOW - GRAM + 1 grams, so both sides keep its least one.
GRAM = 5
#: Benchmark text sent to the tasks at once; a larger benchmark is searched for in several passes.
BLOCK_CHARS = 1_000_000

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FIELDS = [StructField("n_words", LongType()), StructField("hit_spans", ArrayType(SPAN)),
          StructField("hit_items", ArrayType(LongType()))]
ARROW_TYPES = [f.type for f in to_arrow_schema(StructType(FIELDS))]


class BenchmarkIndex:
    """Windows of some benchmark items, by number of words."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, fold=True)
        self.items_of: dict[bytes, set[int]] = {}
        for (item, _), begin, end in zip(items, words.first[:-1].tolist(), words.first[1:].tolist()):
            own = [words.text(i) for i in range(begin, end)]
            size = min(WINDOW, len(own))
            for at in range(len(own) - size + 1) if own else ():
                self.items_of.setdefault(b" ".join(own[at:at + size]), set()).add(item)
        self.hashes: dict[int, np.ndarray] = {}
        left = room(words.first)
        first_words = np.repeat(np.diff(words.first), np.diff(words.first))
        for size in sorted({key.count(b" ") + 1 for key in self.items_of}):
            grams = ngram_hashes(words.hash, size)
            fits = left[:len(grams)] >= size
            if size < WINDOW:
                fits &= first_words[:len(grams)] == size
            self.hashes[size] = np.unique(grams[fits])
        least = winnowed(words.hash, WINDOW, GRAM)
        self.fingerprints = np.unique(least[left[:len(least)] >= WINDOW])

    def find(self, texts: pa.Array) -> list[tuple[int, list[dict], list[int]]]:
        """For each text its number of words, the word spans that windows cover, and the items they are from."""
        words = split_words(texts, ALPHANUMERIC, fold=True)
        left = room(words.first)
        found: list[tuple[int, int]] = []
        for size, known in self.hashes.items():
            if size == WINDOW:
                least = winnowed(words.hash, WINDOW, GRAM)
                new = np.flatnonzero(np.append(True, least[1:] != least[:-1])) if len(least) else np.zeros(0, int)
                shared = np.repeat(among(least[new], self.fingerprints), np.diff(np.append(new, len(least))))
                at = np.flatnonzero(shared & (left[:len(least)] >= WINDOW))
                block = np.unique((at[:, None] + np.arange(WINDOW)).ravel()) if len(at) else at
                grams = np.zeros(len(words.hash), np.uint64)
                for run in np.split(block, np.flatnonzero(np.diff(block) > 1) + 1) if len(block) else ():
                    grams[run[0]:run[-1] + 2 - WINDOW] = ngram_hashes(words.hash[run[0]:run[-1] + 1], WINDOW)
                at = at[among(grams[at], known)]
            else:
                grams = ngram_hashes(words.hash, size)
                at = np.flatnonzero(among(grams, known) & (left[:len(grams)] >= size))
            found += [(i, size) for i in at.tolist()]
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[set[int]] = [set() for _ in range(len(texts))]
        found.sort()
        owner = np.searchsorted(words.first, [i for i, _ in found], side="right") - 1
        for (at, size), text in zip(found, owner.tolist()):
            own = self.items_of.get(b" ".join([words.text(i) for i in range(at, at + size)]))
            if own:
                items[text] |= own
                start = at - int(words.first[text])
                if spans[text] and start <= spans[text][-1]["end"]:
                    spans[text][-1]["end"] = max(spans[text][-1]["end"], start + size)
                else:
                    spans[text].append({"start": start, "end": start + size})
        return [(n, s, sorted(i)) for n, s, i in zip(np.diff(words.first).tolist(), spans, items)]


def _blocks(items: Iterable, limit: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in items:
        block.append((item, text))
        size += len(text)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            carry: list[str] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Mark the words of each document that lie in a benchmark item's window of ``WINDOW`` words.

    Words are runs of digits, letters and non-ASCII characters with A to Z lower-cased. Documents and items keep the
    least gram hash of every window; where both kept the same one, the hit extends to whole windows and is compared
    word by word. So every shared window is found, and nothing else.

    Returns the columns ``carry`` (all by default) with ``n_words``, ``hit_spans`` (word ranges, merged, ``end``
    exclusive) and ``hit_items`` (item ids). Null and empty texts have no words and no hits; items without id or
    words are passed over; equal items each count; repeated documents are each marked; a column of ``documents`` with
    one of the new names gives way. The benchmark travels to the tasks in blocks of bounded size, one pass over the
    documents for each, so that documents never cross the network.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), "text").dropna().toLocalIterator()
    blocks = _blocks(((r[0], r[1]) for r in rows), block_chars)
    out, block, earlier = documents, next(blocks, []), False
    while True:
        following = next(blocks, None)
        out = _marked(out, block, text_column, (documents.columns if following or carry is None else carry), earlier)
        if following is None:
            return out
        out, block, earlier = saved(out, "benchmark-hits"), following, True


def _marked(documents: DataFrame, block: list[tuple[int, str]], text_column: str, carry: list[str],
            earlier: bool) -> DataFrame:
    """Search for one block of items; with ``earlier``, add what it finds to the hits of earlier blocks."""
    index = documents.sparkSession.sparkContext.broadcast(BenchmarkIndex(block))

    def compute(texts: pa.Array) -> list[pa.Array]:
        made = zip(*index.value.find(texts)) if len(texts) else [[]] * len(FIELDS)
        return [pa.array(column, kind) for column, kind in zip(made, ARROW_TYPES)]

    if not earlier:
        return add_columns(documents, text_column, FIELDS, compute, carry)
    before = {"hit_spans": "\x01spans", "hit_items": "\x01items"}
    out = add_columns(documents.withColumnsRenamed(before), text_column, FIELDS, compute, [*carry, *before.values()])
    return out.withColumns({
        "hit_spans": _merged(F.concat("\x01spans", "hit_spans")),
        "hit_items": F.array_sort(F.array_union("\x01items", "hit_items")),
    }).drop(*before.values())


def _merged(spans: F.Column) -> F.Column:
    """Sorted spans, with those that touch or overlap made one."""
    def join(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(ArrayType(SPAN)), join)


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found, with all their columns."""
    marks = find_benchmark_passages(documents.withColumn("\x01", F.struct("*")), benchmark, carry=["\x01"])
    return marks.where(F.size("hit_spans") == 0).select("\x01.*")
