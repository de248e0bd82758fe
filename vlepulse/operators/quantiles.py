"""Exact and approximate quantiles and box statistics, grouped, fully distributed.

Exact quantiles follow the linear-interpolation rule: with ``n`` sorted values,
the ``p`` quantile sits at 0-based position ``p (n - 1)`` and is interpolated
between its two neighbours.

Spark's ``percentile`` keeps every distinct value of a group in one buffer of
one task. Here two passes over the rows suffice, and both combine on the map
side:

1. mergeable summaries of bounded size give, for each wanted quantile, a narrow
   bracket of values that must hold it;
2. values inside a bracket are counted one by one, the many others only per gap
   between brackets. Running counts over these few cells give exact ranks.

:func:`ranked_values` ranks every distinct value, for statistics that need all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_V = "_v"


def _pname(p: float) -> str:
    return "q_" + format(p, ".6f").rstrip("0").replace(".", "_")


def value_frequencies(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct non-null values per group with their counts."""
    return (long.where(F.col(value).isNotNull())
            .select(*keys, F.col(value).cast("double").alias(_V))
            .groupBy(*keys, _V).agg(F.count(F.lit(1)).alias("_cnt")))


def ranked_values(freq: DataFrame, keys: list[str], buckets: int = 16, accuracy: int = 1000,
                  few_groups: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Give every distinct value its exact rank range [_start, _end) within its group, plus ``_n``.

    ``freq`` holds ``keys``, the value ``_v`` and its weight ``_cnt``; ``extra``
    columns are carried through unchanged. With ``few_groups`` the caller vouches that
    the number of groups does not grow with the data (one per named column, say); then
    the boundaries are broadcast, else Spark picks the join.
    """
    extra = extra or []
    inner = [i / buckets for i in range(1, buckets)]
    bounds = freq.groupBy(*keys).agg(
        F.percentile_approx(_V, inner, accuracy).alias("_bounds"))
    bucketed = freq.join(F.broadcast(bounds) if few_groups else bounds, keys, "inner").select(
        *keys, _V, "_cnt", *extra, F.size(F.filter("_bounds", lambda b: b < F.col(_V))).alias("_bucket"))
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.sum("_cnt").alias("_bc"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = sizes.select(
        *keys, "_bucket",
        (F.sum("_bc").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(_V).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(offsets, [*keys, "_bucket"], "inner")
    end = F.col("_off") + F.sum("_cnt").over(within)
    return joined.select(*keys, _V, "_cnt", *extra, "_n", (end - F.col("_cnt")).alias("_start"),
                         end.alias("_end"))


def _cells(long: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int,
           few_groups: bool) -> DataFrame:
    """Count each value near a wanted quantile, and all others per gap: keys, ``_n``, ``_start``, ``_end``, ``_lo``, ``_hi``.

    A cell holds the ranks [_start, _end) of its group, whose values lie from ``_lo`` to ``_hi``.
    """
    values = long.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias(_V))
    slack = 2 / accuracy  # twice the rank error of the summaries
    ends = [min(1.0, max(0.0, p + side * slack)) for p in sorted(probs) for side in (-1, 1)]
    found = values.groupBy(*keys).agg(F.percentile_approx(_V, ends, accuracy).alias("_ends"))
    brackets = found.select(*keys, F.array(*[F.struct(F.col("_ends")[2 * i].alias("low"), F.col("_ends")[2 * i + 1].alias("high"))
                                             for i in range(len(probs))]).alias("_brackets"))
    placed = values.join(F.broadcast(brackets) if few_groups else brackets, keys).select(
        *keys, _V, F.size(F.filter("_brackets", lambda b: b["high"] < F.col(_V))).alias("_passed"),
        F.when(F.exists("_brackets", lambda b: F.col(_V).between(b["low"], b["high"])), F.col(_V)).alias("_near"))
    # Of the values that have passed equally many brackets, those in the gap come before those in the next bracket.
    cells = placed.groupBy(*keys, "_passed", "_near").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_V).alias("_lo"), F.max(_V).alias("_hi"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_passed", F.asc_nulls_first("_near")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.select(*keys, F.sum("_cnt").over(group).alias("_n"), "_lo", "_hi",
                        (F.sum("_cnt").over(upto) - F.col("_cnt")).alias("_start"), F.sum("_cnt").over(upto).alias("_end"))


def exact_quantiles(long: DataFrame, keys: list[str], value: str, probs: list[float], few_groups: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column ``q_<p>`` per probability, exactly interpolated.

    With ``few_groups`` the caller vouches that the number of groups does not grow with the data (one per named column,
    say); then the brackets are broadcast, else Spark picks the join. A greater ``accuracy`` makes the brackets narrower
    and the summaries larger.
    """
    cells = _cells(long, keys, value, probs, accuracy, few_groups)

    def at(rank: Column) -> Column:
        """The value of this rank, where the row's cell holds it: known at both ends of a gap and all over a bracket."""
        inside = (F.col("_start") <= rank) & (rank < F.col("_end"))
        known = (F.when((rank == F.col("_start")) | (F.col("_lo") == F.col("_hi")), F.col("_lo"))
                 .when(rank == F.col("_end") - 1, F.col("_hi"))
                 .otherwise(F.raise_error(F.lit("a quantile lies outside its bracket; raise the accuracy")).cast("double")))
        return F.max(F.when(inside, known))

    picked = [F.first("_n").cast("bigint").alias("n")]
    for p in probs:
        pos = F.lit(p) * (F.col("_n") - 1)
        picked += [at(F.floor(pos)).alias(f"_lo{_pname(p)}"), at(F.ceil(pos)).alias(f"_hi{_pname(p)}"),
                   F.first(pos - F.floor(pos)).alias(f"_part{_pname(p)}")]
    out = []
    for name in map(_pname, probs):
        low, high, part = (F.col(f"{prefix}{name}") for prefix in ("_lo", "_hi", "_part"))
        out.append(F.when(part == 0, low).otherwise(low + part * (high - low)).alias(name))
    return cells.groupBy(*keys).agg(*picked).select(*keys, "n", *out)


def approx_quantiles(long: DataFrame, keys: list[str], value: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` and ``q_<p>`` columns from mergeable quantile summaries (rank error 1/accuracy).

    Each map task builds a bounded-size summary; summaries merge, so memory
    does not grow with the group.
    """
    v = F.col(value).cast("double")
    agg = long.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_qs"))
    return agg.select(*keys, "n", *[F.col("_qs")[i].alias(_pname(p)) for i, p in enumerate(probs)])


def quantile_column(p: float) -> str:
    """Name of the output column holding the ``p`` quantile."""
    return _pname(p)


def box_stats(long: DataFrame, keys: list[str], value: str, exact: bool = True, accuracy: int = 10000,
              few_groups: bool = False) -> DataFrame:
    """Box statistics per group: quartiles, whiskers at the furthest data points within 1.5 IQR, outliers.

    ``whisker_low`` is the smallest value >= q1 - 1.5 IQR, ``whisker_high`` the
    largest value <= q3 + 1.5 IQR; ``n_outliers`` counts values outside them.
    Quartiles are exact (interpolated) or approximate; whiskers and counts are
    always exact: one more pass compares all values with the quartiles.
    """
    probs = [0.25, 0.5, 0.75]
    if exact:
        found = exact_quantiles(long, keys, value, probs, few_groups, accuracy)
    else:
        found = approx_quantiles(long, keys, value, probs, accuracy)
    names = {quantile_column(p): name for p, name in zip(probs, ("q1", "median", "q3"))}
    quartiles = found.withColumnsRenamed(names)
    v, reach = F.col(_V), 1.5 * (F.col("q3") - F.col("q1"))
    low, high = v >= F.col("q1") - reach, v <= F.col("q3") + reach
    values = long.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias(_V))
    return values.join(F.broadcast(quartiles) if few_groups else quartiles, keys).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in ("q1", "median", "q3")],
        F.min(F.when(low, v)).alias("whisker_low"), F.max(F.when(high, v)).alias("whisker_high"),
        F.count_if(~(low & high)).alias("n_outliers"), F.first("n").alias("n"))
