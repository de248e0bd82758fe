"""Ready-made jobs over a folder of raw exports, each a function of (spark, source folder).

Each returns the job's result as a DataFrame. Jobs whose work includes
storing something (models, reports, feature tables) write it under the shared
work folder (see :mod:`vlepulse.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlepulse.ml.forest import stable_input
from vlepulse.operators import activity, approx, association, cleaning, metrics, profiling, stats
from vlepulse.operators.encoding import one_hot
from vlepulse.plans import eda as eda_plan
from vlepulse.plans import early_warning
from vlepulse.plans import enrolment as E
from vlepulse.plans.outcome import OutcomeJob, local_waterfall, summary_points, top_features, workdir_for
from vlepulse.schemas import ENROLMENT_KEY, EXPLORED_CATEGORICAL, EXPLORED_NUMERIC, OUTCOME
from vlepulse.session import fresh_work_path
from vlepulse.sources.tables import catalog_version, is_finished, read_catalog, write_table

_BUILDS: dict = {}
_JOBS: dict = {}


def reset() -> None:
    """Forget builds kept in this session (their cached tables stay until the session clears its cache)."""
    _BUILDS.clear()
    _JOBS.clear()


def tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_catalog(spark, root)


def build(spark: SparkSession, root: str) -> E.EnrolmentBuild:
    """The enrolment build of the tables as they are now; kept until they change."""
    key, version = (id(spark), root), catalog_version(spark, root)
    known, made = _BUILDS.get(key, (None, None))
    if known != version:
        if made is not None:
            made.release()
        made = E.build_all(tables(spark, root))
        _BUILDS[key] = version, made
    return made


def outcome_job(spark: SparkSession, root: str) -> OutcomeJob:
    """The classifier's job on the tables as they are now; kept until they change."""
    key, work = (id(spark), root), workdir_for(spark, root, catalog_version(spark, root))
    job = _JOBS.get(key)
    if job is None or job.work != work:
        if job is not None:
            job.features.unpersist()
        job = OutcomeJob(spark, stable_input(E.classifier_features(build(spark, root).encoded.table)), work)
        _JOBS[key] = job
    return job


# ---- click-log rollups --------------------------------------------------------------------------

def activity_features(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return activity.activity_features(t["student_vle"], t["vle"])


def activity_by_type_long(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return activity.activity_by_type_long(t["student_vle"], t["vle"])


def activity_features_by_assessment(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return activity.activity_features_by_assessment(
        t["student_vle"], t["vle"], t["assessments"], t["courses"], t["student_assessment"])


def site_click_totals(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return activity.site_click_totals(t["student_vle"], t["vle"])


def click_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return stored(activity.quarantine_clicks(t["student_vle"], t["vle"]), "click_quarantine")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new folder under the shared one, and read it back from there."""
    path = fresh_work_path(df.sparkSession, f"tables/{name}")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---- raw profiles and the enrolment build -------------------------------------------------------

def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return stored(profiling.catalog_profile(tables(spark, root)), "raw_table_profile")


def raw_table_validation(spark: SparkSession, root: str) -> DataFrame:
    return stored(profiling.validation_report(tables(spark, root)), "raw_table_validation")


def master_table(spark: SparkSession, root: str) -> DataFrame:
    """The master table; it and the profile of the raw tables are stored."""
    raw_table_profile(spark, root)
    return stored(E.master_table(tables(spark, root)), "master_table")


def enrolment_join_losses(spark: SparkSession, root: str) -> DataFrame:
    return E.enrolment_join_losses(tables(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).cleaned.null_counts


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).cleaned.duplicates


def outlier_caps(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).cleaned.caps


def approx_outlier_caps(spark: SparkSession, root: str) -> DataFrame:
    dedup = build(spark, root).cleaned.deduplicated
    return cleaning.quantile_caps(dedup, E.capped_columns(dedup), 0.98, exact=False)


def outlier_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).cleaned.box_report()


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table; it and the reports on nulls, repeated rows and outliers are stored."""
    cleaned = build(spark, root).cleaned
    stored(cleaned.null_counts, "null_counts")
    stored(cleaned.duplicates, "duplicate_count")
    stored(cleaned.box_report(), "outlier_box_stats")
    return stored(cleaned.table, "clean_table")


def readable_table(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).readable


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """The encoded table; it and the book of its codes are stored."""
    encoded = build(spark, root).encoded
    stored(encoded.book, "label_code_book")
    return stored(encoded.table.drop("dv"), "model_table")


def label_code_book(spark: SparkSession, root: str) -> DataFrame:
    return build(spark, root).encoded.book


def one_hot_encoding(spark: SparkSession, root: str) -> DataFrame:
    b = build(spark, root)
    return one_hot(b.readable, b.encoded.codes)


def duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duplicate_columns(model_table(spark, root))


def classifier_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return E.classifier_features(build(spark, root).encoded.table)


# ---- approximate statistics ---------------------------------------------------------------------

def approx_active_days(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return approx.approx_active_days(t["student_vle"], t["vle"])


def approx_site_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return approx.site_heavy_hitters(tables(spark, root)["student_vle"])


def approx_distinct_students(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_students(tables(spark, root)["student_vle"])


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_box_stats(build(spark, root).readable, EXPLORED_NUMERIC, "final_result", exact=False)


# ---- descriptive statistics ---------------------------------------------------------------------

def histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(build(spark, root).readable, EXPLORED_NUMERIC)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.value_counts(build(spark, root).readable, EXPLORED_CATEGORICAL)


def crosstab_outcome_share(spark: SparkSession, root: str) -> DataFrame:
    cats = [c for c in EXPLORED_CATEGORICAL if c != OUTCOME]
    return stats.crosstab_share(build(spark, root).readable, cats, OUTCOME)


def grouped_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.grouped_box_stats(build(spark, root).readable, EXPLORED_NUMERIC, OUTCOME)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(build(spark, root).readable, [*EXPLORED_NUMERIC, OUTCOME])


def outcome_association_tests(spark: SparkSession, root: str) -> DataFrame:
    """Which explored columns are related to the final result, with the probability of seeing that by chance."""
    categories = [c for c in EXPLORED_CATEGORICAL if c != OUTCOME]
    return association.association_tests(build(spark, root).readable, categories, EXPLORED_NUMERIC, OUTCOME)


def utilization_summary(spark: SparkSession, root: str) -> DataFrame:
    readable = build(spark, root).readable
    return stored(stats.utilization(readable, eda_plan.utilization_columns(readable)), "utilization_summary")


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.cohort_summary(build(spark, root).readable)


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    return eda_plan.eda_long(eda_plan.eda_report(build(spark, root).readable))


# ---- splits and metrics -------------------------------------------------------------------------

def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return outcome_job(spark, root).holdout().select(*ENROLMENT_KEY, "dv", "is_test")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return outcome_job(spark, root).folds().select(*ENROLMENT_KEY, "dv", "fold")


def explanation_sample(spark: SparkSession, root: str) -> DataFrame:
    return outcome_job(spark, root).sample().drop("dv")


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    enc = build(spark, root).encoded.table
    preds = enc.select(F.col("dv").alias("y"),
                       F.when(F.col("total_n_days") < 60, F.lit(1)).otherwise(F.lit(0)).alias("y_pred"))
    return metrics.classification_metrics(preds, "y", "y_pred")


def probability_auc(spark: SparkSession, root: str) -> DataFrame:
    enc = build(spark, root).encoded.table
    return metrics.probability_auc(enc.select(F.col("dv").alias("y"), (-F.col("total_n_days")).alias("s")), "y", "s")


# ---- models -------------------------------------------------------------------------------------

def forest_grid_search(spark: SparkSession, root: str) -> DataFrame:
    return outcome_job(spark, root).grid_table()


def outcome_classifier_predictions(spark: SparkSession, root: str) -> DataFrame:
    return outcome_job(spark, root).predictions()


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    return outcome_job(spark, root).importances()


def outcome_model_report(spark: SparkSession, root: str) -> DataFrame:
    job = outcome_job(spark, root)
    report = job.report()
    write_table(report, f"{job.work}/report")
    if not is_finished(spark, f"{job.work}/shapley"):
        job.explain()
    return spark.read.parquet(f"{job.work}/report")


def batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    job = outcome_job(spark, root)
    job.score_all(f"{job.work}/scores")
    return spark.read.parquet(f"{job.work}/scores")


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    job = outcome_job(spark, root)
    path = f"{job.work}/shapley"
    return spark.read.parquet(path) if is_finished(spark, path) else job.explain()


def shapley_local_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return local_waterfall(shapley_values(spark, root), outcome_job(spark, root).sample())


def shapley_top_features(spark: SparkSession, root: str) -> DataFrame:
    return top_features(shapley_values(spark, root))


def shapley_summary_points(spark: SparkSession, root: str) -> DataFrame:
    return summary_points(shapley_values(spark, root))


def early_warning_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Who is likely to fail or withdraw, from what is known on day 60."""
    return early_warning.early_warnings(tables(spark, root), day=60)


# ---- the whole run ------------------------------------------------------------------------------

def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    """Build, clean and explore the enrolment table, then tune, fit, evaluate and explain the classifier.

    Every stage's tables are written under the work folder; the result is a
    one-row-per-stage summary of what was produced.
    """
    job = outcome_job(spark, root)
    out = f"{job.work}/run"
    b = build(spark, root)
    write_table(profiling.catalog_profile(tables(spark, root)), f"{out}/raw_table_profile")
    write_table(b.master, f"{out}/master")
    write_table(b.cleaned.null_counts, f"{out}/null_counts")
    write_table(b.cleaned.duplicates, f"{out}/duplicate_count")
    write_table(b.cleaned.box_report(), f"{out}/outlier_box_stats")
    write_table(b.readable, f"{out}/readable")
    write_table(b.encoded.table.drop("dv"), f"{out}/model_table")
    write_table(b.encoded.book, f"{out}/label_code_book")
    eda_plan.write_eda(eda_plan.eda_report(b.readable), f"{out}/eda")
    report = outcome_model_report(spark, root)
    write_table(report, f"{out}/outcome_model_report")
    stages = ["raw_table_profile", "master", "null_counts", "duplicate_count", "outlier_box_stats", "readable",
              "model_table", "label_code_book", "outcome_model_report"]
    rows = [(s, spark.read.parquet(f"{out}/{s}").count()) for s in stages]
    rows.append(("shapley_values", spark.read.parquet(f"{job.work}/shapley").count()))
    return spark.createDataFrame(rows, "stage STRING, rows BIGINT")

