"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import (decontamination, exact_dedup, importance_resampling, ngram_join, packing, prefix_trie, secret_scan, sharding,
               substring_dedup, toxicity, whitening)
from .digests import id_list_digests

TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences of 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), TOKENIZER)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of those found by wording, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"), carry=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    worded = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.WORDED))
    return found.select("doc_id", *map(count, secret_scan.WORDED), _digest(listed(worded)).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's place in its shard."""
    placed, _ = sharding.shard_documents(_table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of the benchmark, and the items these are from."""
    found = decontamination.find_benchmark_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), carry=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        _digest(items).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt without the fifth of the documents that is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), labels, carry=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and how many documents it is linked with."""
    found = ngram_join.join_near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "links", "kept")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The share of the documents that importance resampling keeps, drawn towards those labelled as good."""
    labels = _table(spark, folder, "labels").where("quality = 1")
    kept = importance_resampling.resample(_table(spark, folder, "documents"), labels.select("doc_id"))
    return kept.select("doc_id", "log_weight", "draw")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that stay."""
    cut = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stands for all with the same text, white space aside."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame, shard_turns: int = prefix_trie.SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, with a digest of the ids of those that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations, shard_turns=shard_turns)
    ends = id_list_digests(trie.conversations, "ends_key", "conv_id").withColumnRenamed("sha256", "ends_sha256")
    # Nodes where none ends get keys of their own, too short to match, so that they don't all meet in one task.
    no_end = F.unhex(F.hex(F.xxhash64("conv_id", "depth")))
    return trie.nodes.withColumn("ends_key", F.coalesce("ends_key", no_end)).join(ends, "ends_key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", _digest(F.lit(""))).alias("ends_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of each sound embedding, in steps of a 64th."""
    steps = _table(spark, folder, "embeddings").select("vec_id", whitening.whole_steps(F.col("embedding"), 64, 1_000_000).alias("x"))
    usable = whitening.one_length(steps, "x")
    fitted = whitening.fit_whitening(usable, "x", components=16)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    rows = whitening.apply_whitening(usable, "x", fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(fitted.identity_error).alias("identity_error"))
