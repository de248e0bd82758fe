"""Scoring documents for toxicity with a subsequence string kernel that tolerates gaps and inserted characters."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField

from .batches import add_columns
from .words import ALPHANUMERIC, SPACED, split_words

#: Characters from the first to the last of a subsequence, at most, and what each further character in it costs.
SPAN, DECAY = 6, 0.7
#: Subsequences of three and of four characters count; they are hashed into so many cells.
CELL_BITS = 16
CELLS = 1 << CELL_BITS
#: Landmark words of the Nyström approximation.
LANDMARKS = 256
#: Labelled documents that the model is fitted on, at most, for each label.
SAMPLE = 2000

_PICKS = [(0, *rest) for size in (2, 3) for rest in combinations(range(1, SPAN), size)]
_EDGE = ord(" ")
_KEPT = ALPHANUMERIC | ~SPACED


class Bag(NamedTuple):
    """The distinct words of some texts; word ``of[i]`` is the i-th in order, ``first`` as in ``Words``."""

    letters: np.ndarray
    start: np.ndarray
    of: np.ndarray
    first: np.ndarray


def _without(data: np.ndarray, offsets: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts without the dropped bytes."""
    return data[~dropped], offsets - np.searchsorted(np.flatnonzero(dropped), offsets)


def _between_single_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The spaces that have a word of one letter or digit on either side, in the same text."""
    space = ~SPACED[data]
    before, after = np.append(True, space)[:-1], np.append(space, True)[1:]
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = True
    after[starts[1:] - 1] = True
    single = ALPHANUMERIC[data] & before & after
    inner = space & np.append(False, single)[:-1] & np.append(single, False)[1:]
    inner[starts] = False
    inner[starts[1:] - 1] = False
    return inner


def bag_of_words(texts: pa.Array) -> Bag:
    """Lower-cased words between spaces, without any other character that is not a letter or digit.

    So ``i.d.i.o.t`` is one word, and so is ``i d i o t``: single letters in a row belong together. Each word is set
    between two spaces, which stand for its ends.
    """
    lower = pa.compute.utf8_lower(texts)
    offsets = np.frombuffer(lower.buffers()[1], np.int32, len(lower) + 1, lower.offset * 4).astype(np.int64)
    raw = lower.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    data, offsets = _without(data, offsets - offsets[0], ~_KEPT[data])
    data, offsets = _without(data, offsets, _between_single_letters(data, offsets))
    clean = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
    words = split_words(clean)
    _, some, of = np.unique(words.hash, return_index=True, return_inverse=True)
    size = words.end[some] - words.start[some] + 2
    start = np.append(0, np.cumsum(size))
    at = np.arange(start[-1]) - np.repeat(start[:-1], size) - 1 + np.repeat(words.start[some], size)
    letters = words.data[np.clip(at, 0, max(0, len(words.data) - 1))] if len(words.data) else np.zeros(0, np.uint8)
    letters[start[:-1]] = _EDGE
    letters[start[1:] - 1] = _EDGE
    return Bag(letters, start, of, words.first)


def kernel_parts(letters: np.ndarray, start: np.ndarray):
    """For each way to pick characters: their cell from each position on, whether the word goes so far, the weight.

    A word's subsequences grow in number with its length alone, since their span is bounded.
    """
    left = np.repeat(start[1:], np.diff(start)) - np.arange(len(letters))
    wide = letters.astype(np.uint64) + np.uint64(1)
    for pick in _PICKS:
        size = max(0, len(letters) - pick[-1])
        code = np.full(size, len(pick), np.uint64)
        for step in pick:
            code <<= np.uint64(8)
            code += wide[step:size + step]
        code *= np.uint64(0x9E3779B97F4A7C15)
        yield (code >> np.uint64(64 - CELL_BITS)).view(np.int64), left[:size] > pick[-1], DECAY ** (pick[-1] + 1 - len(pick))


def word_scores(letters: np.ndarray, start: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The kernel product of each word, scaled to length one, with each column of ``weights`` (cells first)."""
    total = np.zeros((len(letters), *weights.shape[1:]), np.float32)
    norm = np.zeros(len(letters), np.float32)
    if len(start) == 1:
        return total
    for cell, there, weight in kernel_parts(letters, start):
        factor = there * np.float32(weight)
        total[:len(cell)] += weights[cell] * factor.reshape(-1, *[1] * (weights.ndim - 1))
        norm[:len(cell)] += factor * factor
    norm = np.sqrt(np.maximum(np.add.reduceat(norm, start[:-1]), 1e-6))
    return np.add.reduceat(total, start[:-1], axis=0) / norm.reshape(-1, *[1] * (weights.ndim - 1))


def _letters_of(bag: Bag, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.diff(bag.start)[chosen]
    start = np.append(0, np.cumsum(size))
    at = np.arange(start[-1]) - np.repeat(start[:-1], size) + np.repeat(bag.start[chosen], size)
    return bag.letters[at], start


def _scores_in_parts(bag: Bag, weights: np.ndarray) -> np.ndarray:
    """:func:`word_scores` of all words, some at a time, since it needs many times the memory of the letters."""
    words = np.arange(len(bag.start) - 1)
    return np.concatenate([word_scores(*_letters_of(bag, part), weights) for part in np.array_split(words, len(words) // 10_000 + 1)])


class ToxicityModel(NamedTuple):
    """Cell weights of the support vector machine, its bias, and how a document's worst words make a probability."""

    weights: np.ndarray
    bias: float
    final: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A probability for each text, from its three worst words; longer texts need more."""
        bag = bag_of_words(texts)
        return _probability(_worst(bag, word_scores(bag.letters, bag.start, self.weights) + self.bias), self.final)


def _worst(bag: Bag, word_values: np.ndarray) -> np.ndarray:
    """Per text: one, the three highest word values (at least -2) and the logarithm of its length."""
    out = np.full((len(bag.first) - 1, 5), -2.0)
    out[:, 0], out[:, 4] = 1, np.log1p(np.diff(bag.first))
    filled = np.flatnonzero(np.diff(bag.first))
    values = np.clip(word_values[bag.of], -2, 2).astype(np.float64)
    for place in (1, 2, 3) if len(filled) else ():
        top = np.maximum.reduceat(values, bag.first[filled])
        out[filled, place] = top
        owner = np.repeat(np.arange(len(out)), np.diff(bag.first))
        hit = np.flatnonzero(values == out[owner, place])
        values[hit[np.unique(owner[hit], return_index=True)[1]]] = -2
    return out


def _probability(features: np.ndarray, final: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ final, -30, 30)))


def _fit_margin(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last column is the bias."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(15):
        inside = np.flatnonzero(y * (x @ w) < 1)
        square, side = ridge.copy(), np.zeros(x.shape[1])
        for part in np.array_split(inside, len(inside) // 2000 + 1):  # copies of a few rows at a time
            weighted = x[part] * cost[part, None]
            square += weighted.T @ x[part]
            side += weighted.T @ y[part]
        step = np.linalg.solve(square, side)
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w


def fit_toxicity(texts: list[str], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Learn from labelled texts, all of whose sentences carry the label of their text.

    Which words make a toxic text so is not labelled: at first those that favour toxic texts most count, then in each
    round the worst words of each toxic text under the model of the round before. A word of a clean text is clean unless
    toxic texts have it far more often, so that a few wrong labels or quotations do little harm.
    With only one label present, every text scores as that label.
    """
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(CELLS, np.float32), 0.0, np.array([3.0 if len(texts) and toxic.all() else -3.0, 0, 0, 0, 0]))
    rng = np.random.default_rng(seed)
    bag = bag_of_words(pa.array(texts, pa.string()))
    n_words = len(bag.start) - 1
    owner = np.repeat(np.arange(len(texts)), np.diff(bag.first))
    pairs = np.unique(owner * n_words + bag.of)
    doc, word = pairs // n_words, pairs % n_words
    in_toxic = np.bincount(word[toxic[doc]], minlength=n_words)
    in_clean = np.bincount(word[~toxic[doc]], minlength=n_words)
    share = toxic.sum() / max(1, (~toxic).sum())
    favour = np.sqrt(in_toxic) * np.log((in_toxic + 0.1) / (share * in_clean + 0.1))
    expected = share * in_clean
    clean = (in_clean > 0) & (in_toxic <= np.maximum(3 * expected, expected + 5 * np.sqrt(expected + 1)))
    clean_words, marks = np.flatnonzero(clean), favour.copy()
    half = LANDMARKS // 2
    landmarks = np.unique(np.append(np.argsort(-favour)[:half], rng.permutation(n_words)[:half]))
    letters, start = _letters_of(bag, landmarks)
    table = np.zeros((CELLS, len(landmarks)), np.float32)
    which = np.repeat(np.arange(len(landmarks)), np.diff(start))
    norm = np.zeros(len(landmarks))
    for cell, there, weight in kernel_parts(letters, start):
        at = np.flatnonzero(there)
        np.add.at(table, (cell[at], which[at]), weight)
        np.add.at(norm, which[at], weight * weight)
    table /= np.sqrt(np.maximum(norm, 1e-6)).astype(np.float32)
    values, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-3 * values.max()))
    hard = rng.permutation(clean_words)[:6000]
    known, mapped = np.zeros(0, np.int64), np.zeros((0, len(landmarks)), np.float32)
    weights, bias = np.zeros(CELLS, np.float32), 0.0
    for _ in range(5):
        order = np.lexsort((-marks[word], doc))
        rank = np.arange(len(order)) - np.searchsorted(doc[order], doc[order])
        top = order[(rank < 3) & toxic[doc[order]]]
        marked, times = np.unique(word[top], return_counts=True)
        marked, times = marked[~clean[marked]], times[~clean[marked]]
        chosen = np.append(marked, hard)
        new = np.setdiff1d(chosen, known)
        mapped = np.concatenate([mapped, *[(word_scores(*_letters_of(bag, part), table) @ root).astype(np.float32)
                                           for part in np.array_split(new, len(new) // 500 + 1)]])
        known = np.append(known, new)
        order = np.argsort(known)
        x = mapped[order[np.searchsorted(known, chosen, sorter=order)]]
        x = np.column_stack([x, np.ones(len(x))])
        y = np.append(np.ones(len(marked)), -np.ones(len(hard)))
        w = _fit_margin(x, y, np.append(np.minimum(times, 20), np.ones(len(hard))) * 4.0)
        weights, bias = (table @ (root @ w[:-1])).astype(np.float32), float(w[-1])
        marks = _scores_in_parts(bag, weights) + bias
        hard = np.unique(np.append(hard, clean_words[np.argsort(-marks[clean_words])[:2000]]))
    features = _worst(bag, marks)
    final = np.zeros(5)
    for _ in range(30):
        p = _probability(features, final)
        slope = features.T @ (toxic - p) - 0.05 * final
        final += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(5), slope)
    return ToxicityModel(weights, bias, final)


def labelled_texts(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """Texts of at most ``sample`` documents for each label, chosen by a hash of their id, with their ``toxic`` label."""
    known = labels.select(F.col(id_column).alias("id"), F.col("toxic").cast("boolean").alias("toxic")).dropna().distinct()
    some = [known.where(F.col("toxic") == flag).orderBy(F.xxhash64("id"), "id").limit(sample) for flag in (True, False)]
    texts = documents.select(F.col(id_column).alias("id"), "text").dropna()
    return texts.join(F.broadcast(some[0].unionAll(some[1])), "id").select("id", "text", "toxic").limit(2 * sample)


def score_toxicity(documents: DataFrame, labels: DataFrame, carry: list[str] | None = None,
                   sample: int = SAMPLE) -> DataFrame:
    """Add ``toxicity``, a probability from the text alone, to the columns ``carry`` (all by default).

    A string kernel compares words by their subsequences of three and four characters, gaps included, so that spelling
    tricks change little. A support vector machine over landmark words learns from at most ``sample`` labelled
    documents of each label; all documents are scored by their worst words, over their whole texts. Null and empty
    texts score as texts without words, low where clean texts prevail. Null labels are passed over; with one label
    or none, every text scores the same. A column named ``toxicity`` gives way.
    """
    rows = sorted(labelled_texts(documents, labels, sample=sample).collect())
    model = fit_toxicity([r.text for r in rows], np.array([r.toxic for r in rows], bool))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, "text", [StructField("toxicity", DoubleType())],
                       lambda texts: [pa.array(shared.value.scores(texts))], carry)


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "doc_id", "text"), labels, carry=["row"])
    return scored.where(F.col("toxicity") < limit).select("row.*")
