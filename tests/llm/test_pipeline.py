"""The stages from raw documents to sequences. All texts, insults and credentials are made up for the tests."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices(["ta", "ri", "mo", "len", "shu"], k=3)) for _ in range(n))
    texts = {i: words(60) for i in range(90)}
    for i in range(0, 30):
        texts[i] += " zorblak zorblak " + words(3) + " zorblak"
    item = words(20)
    texts |= {90: texts[50], 91: texts[51] + " end", 92: words(30) + " " + item, 93: words(30) + " password=hunter22", 94: None, 95: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 30)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(30, 90), 93, 94, 95}
    assert left[93].text.endswith(" [removed]") and left[93].n_chars == len(left[93].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == set(left) and packed.groupby("sequence_id").length.sum().max() <= 4096
