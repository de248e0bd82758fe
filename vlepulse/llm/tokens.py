"""Token ids of whole texts with a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a task process remembers, at about 40 bytes each; beyond that it starts afresh.
REMEMBERED_WORDS = 1_000_000


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts`` and have ``sizes``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def only_letters(words: pa.Array) -> pa.Array:
    """Whether each word is made of letters alone and stays so when normalized and in lower case."""
    plain, listed = pc.utf8_is_alpha(words), words.to_pylist()
    joined = " ".join(listed)
    if is_normalized("NFC", joined) and "İ" not in joined:  # the one letter whose lower case adds a mark
        return plain
    return pc.and_(plain, pa.array([is_normalized("NFC", word) and "İ" not in word for word in listed], pa.bool_()))


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, so that the parts between spaces stand alone.

    The ids equal those of encoding each text at once. The words that it has met are kept in Arrow arrays, each with
    the stretch of ``_ids`` that is its own.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a run of letters
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""]), np.zeros(0, np.uint32)
        self._starts, self._sizes = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (no nulls) in one array, and how many each text has."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        # Letters and the punctuation after them are separate tokens; other words are encoded as they are.
        letters = pc.ascii_rtrim(pc.ascii_lower(words.dictionary), characters=string.punctuation)
        plain = only_letters(letters)
        first = pc.if_else(plain, letters, words.dictionary)
        rest = self._tails(words.dictionary, pc.binary_length(first).to_numpy(False))
        known = self._known(pa.concat_arrays([first, rest])).reshape(2, -1).T.ravel()
        sizes = self._sizes[known]
        ids, sizes = runs(self._ids, self._starts[known], sizes), sizes.reshape(-1, 2).sum(axis=1)
        at = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        return runs(ids, (np.cumsum(sizes) - sizes)[at], sizes[at]), np.diff(ends[split.offsets.to_numpy()])

    @staticmethod
    def _tails(words: pa.Array, cut: np.ndarray) -> pa.Array:
        """What is left of each word after its first ``cut`` bytes."""
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4)
        sizes = np.diff(offsets) - cut
        data = runs(np.frombuffer(words.buffers()[2] or b"", np.uint8), offsets[:-1] + cut, sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(data))

    def _known(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, after learning those that are new."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        new = words.filter(pc.invert(pc.is_in(words, self._words))).unique()
        plain = only_letters(new)
        for some, joined in ((new.filter(plain), True), (new.filter(pc.invert(plain)), False)):
            for at in range(0, len(some), 5000):
                self._learn(some.slice(at, 5000), joined)
        return pc.index_in(words, self._words).to_numpy()

    def _learn(self, words: pa.Array, joined: bool) -> None:
        listed = words.to_pylist()
        encode = self._tokenizer.encode_batch_fast
        if joined:  # as one text, which is faster: a run of letters ends with its only token of that kind
            ids = np.array(encode([" ".join(listed)], add_special_tokens=False)[0].ids, np.uint32)
            sizes = np.diff(np.flatnonzero(self._last[ids]) + 1, prepend=0)
        else:
            each = [e.ids for e in encode(listed, add_special_tokens=False)]
            sizes = np.array([len(i) for i in each])
            ids = np.array([i for own in each for i in own], np.uint32)
        self._words = pa.concat_arrays([self._words, words])
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes, self._ids = np.append(self._sizes, sizes), np.append(self._ids, ids)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each task process, which also fills in environment variables in the path."""
    return WordTokenizer(os.path.expandvars(path))
