"""Sequence packing: exact round trip of the ids, gapless sequences, few of them."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vlepulse.llm import packing
from vlepulse.llm.tokens import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_wise_ids_equal_whole_text_ids():
    texts = ["", " ", "It's  A Café.\tÉtude, ... don't!!\n\nx.y 12,5 1.", "<|endoftext|> <|ENDOFTEXT|>A. b<|endoftext|>.",
             "ΟΣ Σ. İx, é. \x1c a b   c ., ,. .", "Tion. tion, TION tion", "\u0958\u0916 ab \u0958.", "word…!! a's' 's", " 각 x²!"]
    rng = random.Random(1)
    texts += ["".join(rng.choices("aB' .,sStT1²é\u0301ÉΣσ<|>\n ー字…-_ ", k=rng.randint(0, 30))) for _ in range(3000)]
    whole = [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    tokenizer = WordTokenizer(PATH)
    for some in (slice(None), slice(7, 2000), slice(0, 0)):
        assert encoded(tokenizer, texts[some]) == whole[some]


def encoded(tokenizer, texts):
    ids, sizes = tokenizer.encode(pa.array(texts, pa.string()))
    return [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] if texts else []


def test_best_fit_leaves_at_most_one_half_empty_bin():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = packing.best_fit(lengths, 100)
    fill = np.bincount(bins, lengths)
    assert fill.max() <= 100 and (fill <= 50).sum() <= 1
    assert len(fill) <= lengths.sum() / 100 * 1.1
    for b in range(len(fill)):
        own = np.flatnonzero(bins == b)
        order = own[np.argsort(offsets[own])]
        assert offsets[order].tolist() == [0, *np.cumsum(lengths[order])[:-1]]


def test_packed_sequences_hold_every_token_once(spark):
    rows = [(i, " ".join(["word"] * (i * 37 % 90)), "x") for i in range(300)] + [(7, None, "y"), (None, "a b", "z"),
                                                                               (5, "long " * 1000, "z"), (5, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bin string").repartition(9)
    packed = packing.pack_documents(docs, PATH, capacity=100).toPandas()
    tokenizer = WordTokenizer(PATH)
    wanted = sorted((str(i), np.array([*ids, 1], "<u4").tobytes())
                    for (i, *_), ids in zip(rows, encoded(tokenizer, [r[1] or "" for r in rows])))
    whole = packed[packed.doc_id != 5]
    assert sorted(zip(whole.doc_id.map(lambda v: str(int(v)) if v == v else "None"), map(bytes, whole.ids))) == [
        w for w in wanted if w[0] != "5"]
    long = packed[(packed.doc_id == 5) & (packed.start + packed.length > 100) | (packed.doc_id == 5) & (packed.length == 100)]
    assert sorted(long.piece) == list(range(11)) and long.length.sum() == 1001
    assert (packed.length * 4 == packed.ids.map(len)).all()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 100
    assert packed.sequence_id.nunique() <= packed.length.sum() / 100 * 1.1


def test_no_documents_give_no_sequences(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, PATH).count() == 0
