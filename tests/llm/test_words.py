"""Words and n-gram hashes against regular expressions and plain loops."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from vlepulse.llm.words import ALPHANUMERIC, SPACED, ngram_hashes, room, split_words

TEXTS = st.lists(st.text(alphabet="aAz9 \n\t\x1cé .-_", max_size=30), max_size=6)


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_match_regular_expressions(texts):
    for table, fold, pattern in ((SPACED, False, "[^\\x20\\x09-\\x0D]+"),
                                 (ALPHANUMERIC, True, "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")):
        words = split_words(pa.array(["x x", *texts], pa.string()).slice(1), table, fold)
        found = [words.text(i).decode() for i in range(len(words.hash))]
        lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t) if fold else t for t in texts]
        wanted = [re.findall(pattern, t) for t in lowered]
        assert found == [w for ws in wanted for w in ws]
        assert np.diff(words.first).tolist() == [len(w) for w in wanted]
        assert len(set(zip(found, words.hash.tolist()))) == len(set(found)) == len(set(words.hash.tolist()))


def test_ngram_hashes_depend_on_content_and_order_only():
    words = split_words(pa.array(["a b c d e f a b c d e f", "c b a"]))
    for n in range(1, 14):
        grams = ngram_hashes(words.hash, n)
        keys = [tuple(words.hash[i:i + n].tolist()) for i in range(len(words.hash) - n + 1)]
        assert len(grams) == max(0, len(keys))
        assert len(set(zip(keys, grams.tolist()))) == len(set(keys)) == len(set(grams.tolist()))
    assert room(words.first).tolist() == [*range(12, 0, -1), 3, 2, 1]
