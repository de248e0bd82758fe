"""Evaluation metrics computed as one-row tables.

Classification counts come from one aggregate. The exact ROC AUC sorts no
rows: scores are reduced to distinct values with positive and negative counts,
and the negatives ranked below each score come from the bucketed rank table of
:mod:`vlepulse.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.operators.quantiles import ranked_values


def _ratio(num, den):
    return F.when(den != 0, num / den)


def classification_metrics(df: DataFrame, y: str = "y", pred: str = "y_pred") -> DataFrame:
    """Confusion counts (positive = 1), accuracy, F1, precision, recall and hard-label ROC AUC."""
    counts = df.agg(
        F.count_if((F.col(y) == 0) & (F.col(pred) == 0)).alias("tn"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 1)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    tpr = _ratio(tp, tp + fn)
    tnr = _ratio(tn, tn + fp)
    return counts.select(
        "tn", "fp", "fn", "tp",
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _ratio(tp, tp + fp).alias("precision"),
        tpr.alias("recall"),
        ((tpr + tnr) / 2).alias("roc_auc_hard"),
    )


def score_frequencies(df: DataFrame, y: str, score: str, keys: list[str]) -> DataFrame:
    """The positive rows (``_pos``) and the negative ones (``_cnt``) of each distinct score ``_v`` per group."""
    return df.where(F.col(score).isNotNull() & F.col(y).isNotNull()).groupBy(
        *keys, F.col(score).cast("double").alias("_v")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) != 1).alias("_cnt"))


def _auc_aggs() -> list:
    # _start = negatives with a smaller score; ties add half of the negatives at the same score.
    return [
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(F.col("_pos").cast("double") * (F.col("_start") + 0.5 * F.col("_cnt"))).alias("_num"),
    ]


def _auc_select(agg: DataFrame, keys: list[str]) -> DataFrame:
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    return agg.select(*keys, "n_pos", "n_neg",
                      F.when((n_pos > 0) & (n_neg > 0), F.col("_num") / (n_pos * n_neg)).alias("auc"))


def probability_auc_in_parts(df: DataFrame, y: str, score: str, keys: list[str], part: Column) -> DataFrame:
    """:func:`grouped_probability_auc` for many groups whose scores can be told apart beforehand.

    ``part`` numbers ranges of the score in rising order. Each range of each group is ranked by itself, so the rows are
    read and shuffled only once; the few sums per range then add up.
    """
    rows = df.withColumn("_part", part).repartition(*keys, "_part")
    upto = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = score_frequencies(rows, y, score, [*keys, "_part"]).withColumn("_start", F.sum("_cnt").over(upto) - F.col("_cnt"))
    parts = ranked.groupBy(*keys, "_part").agg(*_auc_aggs())
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n_neg").over(before), F.lit(0))
    added = parts.withColumn("_num", F.col("_num") + F.col("n_pos").cast("double") * below)
    return _auc_select(added.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n_pos", "n_neg", "_num")]), keys)


def grouped_probability_auc(df: DataFrame, y: str, score: str, keys: list[str], buckets: int = 64) -> DataFrame:
    """Exact ROC AUC of ``score`` against binary ``y`` per group: keys, n_pos, n_neg, auc.

    Over all pairs of one positive and one negative row, the share where the
    positive scores higher, ties counting one half; null without both classes.
    """
    ranked = ranked_values(score_frequencies(df, y, score, keys), keys, buckets, extra=["_pos"])
    return _auc_select(ranked.groupBy(*keys).agg(*_auc_aggs()), keys)


def probability_auc(df: DataFrame, y: str, score: str, buckets: int = 64) -> DataFrame:
    """Exact ROC AUC of ``score`` against binary ``y`` over the whole table: one row (n_pos, n_neg, auc)."""
    freq = score_frequencies(df.withColumn("_g", F.lit(0)), y, score, ["_g"])
    return _auc_select(ranked_values(freq, ["_g"], buckets, few_groups=True, extra=["_pos"]).agg(*_auc_aggs()), [])


def regression_metrics(df: DataFrame, y: str, pred: str) -> DataFrame:
    """n, mean squared error and R-squared (null when the truth is constant; both null when n = 0)."""
    both = df.where(F.col(y).isNotNull() & F.col(pred).isNotNull())
    err = F.col(y).cast("double") - F.col(pred).cast("double")
    agg = both.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"),
                   F.var_pop(F.col(y).cast("double")).alias("_var"))
    sst = F.col("_var") * F.col("n")
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("_sse") / F.col("n")).alias("mse"),
        F.when((F.col("n") > 0) & (sst > 0), 1 - F.col("_sse") / sst).alias("r2"),
    )
