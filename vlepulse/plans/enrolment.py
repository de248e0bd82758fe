"""Build, clean and encode the enrolment table.

``master_table``  one wide row per enrolment: demographics and outcome, the two
                  registration days, per-type activity features and totals.
``clean``         drop empty columns and rows without a deprivation band, zero
                  fill numbers, drop repeated rows, cap counts and activity
                  columns at their 98th percentile.
``readable``      adds year and semester split from the presentation code.
``encoded``       sorted integer codes for nine categorical columns and the
                  overall click product; the input of the models.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlepulse.functions.columns import negative_outcome, period_semester, period_year
from vlepulse.operators import cleaning
from vlepulse.operators.activity import activity_features
from vlepulse.operators.common import unpivot_columns
from vlepulse.operators.encoding import apply_codes, book_to_dict, code_book
from vlepulse.operators.quantiles import box_stats
from vlepulse.schemas import (
    ACTIVITY_TYPES, CAPPED_BASE_COLUMNS, CLASSIFIER_FEATURES, CLICKS_PREFIX, DAYS_PREFIX, ENCODED_COLUMNS,
    ENROLMENT_KEY, OUTCOME, per_type_columns,
)

REGISTRATION_DAYS = ["date_registration", "date_unregistration"]


def enrolments(info: DataFrame, registration: DataFrame) -> DataFrame:
    """Enrolment attributes joined to registration days on the enrolment key (1:1, inner)."""
    return info.join(registration.select(*ENROLMENT_KEY, *REGISTRATION_DAYS), ENROLMENT_KEY, "inner")


def master_table(tables: dict[str, DataFrame], types: list[str] | None = None) -> DataFrame:
    """One row per joined enrolment with at least one typed click row.

    The click log is rolled up before it meets the enrolments, so the join on
    the enrolment key sees one feature row per enrolment; that side arrives
    already hash-partitioned on the key.
    """
    types = ACTIVITY_TYPES if types is None else types
    info = tables["student_info"]
    feats = activity_features(tables["student_vle"], tables["vle"], types)
    joined = enrolments(info, tables["student_registration"]).join(feats, ENROLMENT_KEY, "inner")
    return joined.select(*info.columns, *REGISTRATION_DAYS, *per_type_columns(types),
                         "total_n_days", "avg_total_sum_clicks")


def enrolment_join_losses(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct enrolments of student_info missing from the master table, with the reason."""
    info_keys = tables["student_info"].select(*ENROLMENT_KEY).distinct()
    reg_keys = tables["student_registration"].select(*ENROLMENT_KEY).distinct().withColumn("_reg", F.lit(True))
    from vlepulse.operators.activity import typed_clicks

    active = typed_clicks(tables["student_vle"], tables["vle"]).select(*ENROLMENT_KEY).distinct().withColumn(
        "_act", F.lit(True))
    j = info_keys.join(reg_keys, ENROLMENT_KEY, "left").join(active, ENROLMENT_KEY, "left")
    return j.where(F.col("_reg").isNull() | F.col("_act").isNull()).select(
        *ENROLMENT_KEY,
        F.when(F.col("_reg").isNull(), F.lit("no_registration")).otherwise(F.lit("no_clicks")).alias("reason"))


def capped_columns(df: DataFrame) -> list[str]:
    """Counts and per-type activity columns present in the table; the totals are not capped."""
    base = [c for c in CAPPED_BASE_COLUMNS if c in df.columns]
    return base + [c for c in df.columns if c.startswith((DAYS_PREFIX, CLICKS_PREFIX))]


@dataclass
class CleanResult:
    table: DataFrame            # cleaned and capped
    null_counts: DataFrame      # per column of the input, before cleaning
    deduplicated: DataFrame     # after zero fill and dedupe, before capping
    duplicates: DataFrame       # one-row duplicate report of the zero-filled table
    caps: DataFrame             # (column_name, cap)
    dropped_columns: list[str] = field(default_factory=list)

    def box_report(self, exact: bool = True) -> DataFrame:
        """Box statistics of every capped column before ('raw') and after ('capped') capping."""
        cols = capped_columns(self.deduplicated)
        raw = unpivot_columns(self.deduplicated, [], cols).withColumn("stage", F.lit("raw"))
        capped = unpivot_columns(self.table, [], cols).withColumn("stage", F.lit("capped"))
        stats = box_stats(raw.unionByName(capped), ["stage", "column_name"], "value", exact=exact, few_groups=True)
        return stats.select("stage", "column_name", "q1", "median", "q3", "whisker_low", "whisker_high",
                            "n_outliers", "n")


def clean(master: DataFrame, null_row_columns: list[str] | None = None, quantile: float = 0.98,
          exact: bool = True) -> CleanResult:
    """The cleaning steps, in order: empty columns, null rows, zero fill, dedupe, caps.

    The deduplicated table feeds the caps fit, the box report and the capped
    output, so it is persisted (memory and disk; lost blocks are recomputed).
    """
    nulls, dropped = cleaning.null_profile(master)
    step = master.drop(*dropped)
    step = cleaning.drop_null_rows(step, null_row_columns or ["imd_band"])
    filled = cleaning.zero_fill(step)
    dupes = cleaning.duplicate_count(filled)
    dedup = filled.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    caps = cleaning.quantile_caps(dedup, capped_columns(dedup), quantile, exact=exact)
    capped = cleaning.apply_caps(dedup, cleaning.caps_dict(caps))
    return CleanResult(table=capped, null_counts=nulls, deduplicated=dedup, duplicates=dupes, caps=caps,
                       dropped_columns=dropped)


def readable(cleaned: DataFrame) -> DataFrame:
    """Adds ``year`` and ``semester``: first four and last character of the white-space-free presentation code."""
    code = F.col("code_presentation")
    return cleaned.withColumns({"year": period_year(code), "semester": period_semester(code)})


@dataclass
class Encoded:
    table: DataFrame                 # model table: codes in place, plus overall_total_clicks
    book: DataFrame                  # (column_name, level, code)

    @cached_property
    def codes(self) -> dict[str, dict[str, int]]:
        """The book by column and level, for indicator columns."""
        return {c: {} for c in ENCODED_COLUMNS} | book_to_dict(self.book)


def encode(readable_table: DataFrame, columns: list[str] | None = None, keep_target: bool = False) -> Encoded:
    """Sorted integer codes for the categorical columns and the overall click product.

    With ``keep_target`` the table also carries ``dv``: 1 for a Fail or
    Withdrawn outcome label, decided on the label before it is coded.
    """
    columns = ENCODED_COLUMNS if columns is None else columns
    book = code_book(readable_table, columns).persist(StorageLevel.MEMORY_AND_DISK)  # every coded column joins it
    base = readable_table
    if keep_target:
        base = base.withColumn("dv", negative_outcome(F.col(OUTCOME)))
    table = apply_codes(base, book, columns).withColumn(
        "overall_total_clicks", (F.col("total_n_days") * F.col("avg_total_sum_clicks")).cast("double"))
    if keep_target:
        table = table.select(*[c for c in table.columns if c != "dv"], "dv")
    return Encoded(table=table, book=book)


def classifier_features(encoded_with_target: DataFrame, features: list[str] | None = None) -> DataFrame:
    """The enrolment key (module as its code), the classifier features and ``dv``; year is read as INT."""
    features = CLASSIFIER_FEATURES if features is None else features
    cols = []
    for c in features:
        if c == "year":
            cols.append(F.col("year").try_cast("int").alias("year"))
        elif c != "code_module":
            cols.append(F.col(c))
    return encoded_with_target.select(*ENROLMENT_KEY, *cols, F.col("dv").cast("int").alias("dv"))


@dataclass
class EnrolmentBuild:
    master: DataFrame
    cleaned: CleanResult
    readable: DataFrame
    encoded: Encoded

    def release(self) -> None:
        """Drop the tables that the build keeps in memory and on disk."""
        self.master.unpersist()
        self.cleaned.deduplicated.unpersist()
        self.encoded.book.unpersist()


def build_all(tables: dict[str, DataFrame], exact: bool = True) -> EnrolmentBuild:
    """Master, cleaned, readable and encoded tables in one lazy chain."""
    # The master table feeds the null profile, the empty-column fit and the cleaned table: build it once.
    master = master_table(tables).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = clean(master, exact=exact)
    read = readable(cleaned.table)
    enc = encode(read, keep_target=True)
    return EnrolmentBuild(master=master, cleaned=cleaned, readable=read, encoded=enc)
