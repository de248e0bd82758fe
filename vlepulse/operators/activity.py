"""Click-log rollups: typed clicks, daily activity, and per-enrolment activity features.

The log is the one table that grows without bound, so every rollup here is
shaped to shuffle as little of it as possible:

* the site dimension is joined by a size-checked broadcast, so the log is never
  shuffled for typing and the hot homepage site cannot skew a join;
* the first aggregate marks active days as bits, one number for 64 days of an
  enrolment and type. It combines map side, so that repeated and neighbouring
  days collapse before the shuffle and no single key can carry more than one row
  per span and map task across the network;
* those few rows are hash-partitioned once on the enrolment key, after which the
  per-type pivot and the distinct-day totals run without another exchange;
* presentations and types travel as numbers, one packed with the span into a
  single column, so that the many groups of the log take little memory and space;
* spans add up: a later batch merges into stored ones without the log behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.schemas import ACTIVITY_TYPES, CLICKS_PREFIX, DAYS_PREFIX, ENROLMENT_KEY, PRESENTATION_KEY, SITE_KEY

_SPANS = 2 ** 27  # more than all spans of 64 days that an INT day can lie in


def site_types(sites: DataFrame) -> DataFrame:
    """The site dimension reduced to its join key and activity type."""
    return sites.select(*SITE_KEY, "activity_type")


def typed_clicks(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Click rows inner-joined to their site on (module, presentation, site); rows of unknown sites drop out."""
    return clicks.join(site_types(sites), SITE_KEY, "inner")


def quarantine_clicks(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Click rows whose site is unknown for their presentation, all columns unchanged.

    A left anti join against the site keys; a null key never matches,
    so such rows are quarantined too.
    """
    keys = sites.select(*SITE_KEY).distinct()
    return clicks.join(keys, SITE_KEY, "left_anti").select(*clicks.columns)


def activity_spans(typed: DataFrame, keys: list[str] | None = None, type_col: str = "activity_type",
                   day_col: str = "date", clicks_col: str = "sum_click") -> DataFrame:
    """One row per key, activity type and 64 days: the active days as bits of ``days``, log rows and clicks."""
    keys = keys or ENROLMENT_KEY
    return typed.groupBy(*keys, F.col(type_col).alias("activity_type"), F.shiftright(day_col, 6).alias("span")).agg(
        *span_measures(day_col, clicks_col))


def span_measures(day_col: str, clicks_col: str) -> list[Column]:
    """Of one span of 64 days: the active days as bits of ``days``, log rows and clicks."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(day_col).bitwiseAND(63))
    return [F.bit_or(bit).alias("days"), F.count(F.lit(1)).alias("n_rows"), F.sum(clicks_col).cast("bigint").alias("clicks")]


def merge_spans(spans: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add up the spans of several batches; a day that two of them have counts once."""
    keys = keys or ENROLMENT_KEY
    return spans.groupBy(*keys, "activity_type", "span").agg(
        F.bit_or("days").alias("days"), F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("clicks").cast("bigint").alias("clicks"))


def pivot_spans(spans: DataFrame, keys: list[str] | None = None, types: list[str] | None = None,
                marks: list | None = None) -> DataFrame:
    """Wide activity features from :func:`activity_spans`.

    For each listed type: ``n_days_<type>`` (distinct days) and
    ``avg_sum_clicks_<type>`` (mean clicks per log row), both null when the key
    has no row of that type. Rows of other types count only in the totals
    ``total_n_days`` and ``avg_total_sum_clicks``. ``marks`` are the values of
    ``activity_type`` that stand for the types, if not their names.
    """
    keys = keys or ENROLMENT_KEY
    types = ACTIVITY_TYPES if types is None else types
    measures = {"d": F.bit_count("days"), "c": F.col("clicks"), "r": F.col("n_rows")}
    parts = [F.sum(F.when(F.col("activity_type") == mark, measure)).alias(f"_{m}{i}")
             for i, mark in enumerate(marks or types) for m, measure in measures.items()]
    # Days shared by several types meet as bits of one span; the sums of the spans then add up.
    by_span = spans.repartition(*keys).groupBy(*keys, "span").agg(
        F.bit_or("days").alias("_days"), F.sum("clicks").alias("_c"), F.sum("n_rows").alias("_r"), *parts)
    added = by_span.groupBy(*keys).agg(
        F.sum(F.bit_count("_days")).alias("_days"),
        *[F.sum(c).alias(c) for c in by_span.columns if c not in (*keys, "span", "_days")])
    return added.select(
        *keys, *[F.col(f"_d{i}").alias(DAYS_PREFIX + name) for i, name in enumerate(types)],
        *[(F.col(f"_c{i}") / F.col(f"_r{i}")).alias(CLICKS_PREFIX + name) for i, name in enumerate(types)],
        F.col("_days").alias("total_n_days"), (F.col("_c") / F.col("_r")).alias("avg_total_sum_clicks"))


def activity_features(clicks: DataFrame, sites: DataFrame, types: list[str] | None = None) -> DataFrame:
    """One wide activity row per enrolment with at least one typed click row."""
    types = ACTIVITY_TYPES if types is None else types
    # The sites are few, so one task can number their presentations. Types are numbered as listed, all others 0.
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, types)).cast("array<string>"), F.col("activity_type")), F.lit(0))
    place = F.dense_rank().over(Window.orderBy(*PRESENTATION_KEY)).cast("bigint")
    numbered = sites.select(*SITE_KEY, place.alias("_place"), kind.cast("bigint").alias("_kind"))
    span = F.coalesce(F.shiftright("date", 6), F.lit(_SPANS // 4)) + _SPANS // 4  # a missing day has a span of its own
    group = (F.col("_place") * (len(types) + 1) + F.col("_kind")) * _SPANS + span
    counted = clicks.join(numbered, SITE_KEY).groupBy("id_student", group.alias("_group")).agg(*span_measures("date", "sum_click"))
    both = F.shiftright("_group", _SPANS.bit_length() - 1)
    spans = counted.select("id_student", F.floor(both / (len(types) + 1)).alias("_place"),
                           (both % (len(types) + 1)).alias("activity_type"), (F.col("_group") % _SPANS).alias("span"),
                           "days", "n_rows", "clicks")
    features = pivot_spans(spans, ["_place", "id_student"], types, list(range(1, len(types) + 1)))
    places = numbered.select("_place", *PRESENTATION_KEY).distinct()
    return features.join(places, "_place").select(*ENROLMENT_KEY, *features.columns[2:])


def activity_by_type_long(clicks: DataFrame, sites: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key and activity type (any type): active days, log rows, clicks and mean clicks per row."""
    keys = keys or ENROLMENT_KEY
    return activity_spans(typed_clicks(clicks, sites), keys).groupBy(*keys, "activity_type").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum(F.bit_count("days")).cast("bigint").alias("n_days"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        (F.sum("clicks") / F.sum("n_rows")).alias("avg_sum_clicks"),
    )


def site_click_totals(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site seen in the log: rows, clicks, distinct students and days, with the site's type.

    The distinct counts use Spark's expand-based plan: rows are first reduced
    to distinct (site, student) and (site, day) pairs spread over all tasks by
    the full key, so the hot site's work is split across the cluster.
    """
    totals = clicks.groupBy("id_site").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sum_click").cast("bigint").alias("total_clicks"),
        F.count_distinct("id_student").alias("n_students"),
        F.count_distinct("date").alias("n_days"),
    )
    kinds = sites.select("id_site", "activity_type").dropDuplicates(["id_site"])
    return totals.join(kinds, "id_site", "left").select(
        "id_site", "activity_type", "n_rows", "total_clicks", "n_students", "n_days")


def assessment_deadlines(assessments: DataFrame, courses: DataFrame) -> DataFrame:
    """Each assessment with its presentation and deadline; one without a day (often the exam) closes with the presentation."""
    length = courses.dropDuplicates(["code_module", "code_presentation"])
    return (assessments.dropDuplicates(["id_assessment"]).join(length, ["code_module", "code_presentation"], "left")
            .select("id_assessment", "code_module", "code_presentation",
                    F.coalesce("date", "module_presentation_length").alias("deadline")))


def activity_features_by_assessment(clicks: DataFrame, sites: DataFrame, assessments: DataFrame, courses: DataFrame,
                                    submissions: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Activity features per enrolment and assessment that it submitted.

    A click counts toward the first deadline of its presentation on or after its day, and so for every assessment due
    then; clicks after the last deadline count for none. Submissions without clicks have ``total_n_days`` 0 and nulls.
    The sorted deadlines of a presentation are one small row, in which each click looks up its own, so that no click is
    repeated and the log isn't shuffled for it.
    """
    deadlines = assessment_deadlines(assessments, courses)
    per_presentation = deadlines.groupBy("code_module", "code_presentation").agg(
        F.array_sort(F.collect_set("deadline")).alias("_deadlines"))
    due = F.get(F.filter("_deadlines", lambda d: d >= F.col("date")), F.lit(0))
    typed = typed_clicks(clicks, sites).join(per_presentation, ["code_module", "code_presentation"]).withColumn("deadline", due)
    keys = [*ENROLMENT_KEY, "deadline"]
    features = pivot_spans(activity_spans(typed.where("deadline is not null"), keys), keys, types)
    pairs = submissions.select("id_assessment", "id_student").distinct().join(deadlines, "id_assessment")
    return (pairs.join(features, keys, "left").na.fill(0, ["total_n_days"])
            .select(*ENROLMENT_KEY, "id_assessment", *[c for c in features.columns if c not in keys]))
