"""Early warning: who will fail or withdraw, judged on a given day by nothing that becomes known later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlepulse.functions.columns import negative_outcome
from vlepulse.ml import forest as rf
from vlepulse.operators.activity import activity_features
from vlepulse.operators.encoding import apply_codes, code_book
from vlepulse.operators.sampling import holdout_flags
from vlepulse.plans.enrolment import enrolments
from vlepulse.schemas import ENROLMENT_KEY, OUTCOME, per_type_columns

TREES, DEPTH = 200, 7
ACTIVITY = [*per_type_columns(), "total_n_days", "avg_total_sum_clicks"]


def as_of(tables: dict[str, DataFrame], day: int) -> dict[str, DataFrame]:
    """The raw tables as they stood at the end of ``day``: no later clicks, registrations, withdrawals, and no outcomes."""
    registration = tables["student_registration"].where(F.col("date_registration").isNull() | (F.col("date_registration") <= day))
    left = F.when(F.col("date_unregistration") <= day, F.col("date_unregistration"))
    return {
        "student_info": tables["student_info"].drop(OUTCOME),
        "student_registration": registration.withColumn("date_unregistration", left),
        "student_vle": tables["student_vle"].where(F.col("date") <= day),
        "vle": tables["vle"],
    }


def known_features(tables: dict[str, DataFrame], day: int) -> tuple[DataFrame, list[str]]:
    """One row per enrolment registered at the end of ``day``, with its features then, and their names.

    Enrolments without clicks have zero activity. Categories are coded by sorted order; ``code_module`` and
    ``code_presentation`` are features, too, under names that end in ``_code``.
    """
    then = as_of(tables, day)
    present = enrolments(then["student_info"].distinct(), then["student_registration"]).where("date_unregistration is null")
    active = activity_features(then["student_vle"], then["vle"])
    rows = present.drop("date_unregistration").join(active, ENROLMENT_KEY, "left").na.fill(0, ACTIVITY)
    rows = rows.withColumns({f"{c}_code": F.col(c) for c in ENROLMENT_KEY[:2]})
    features = [c for c in rows.columns if c not in ENROLMENT_KEY]
    texts = [name for name, kind in rows.dtypes if kind == "string" and name in features]
    return apply_codes(rows, code_book(rows, texts), texts), features


def early_warnings(tables: dict[str, DataFrame], day: int = 60, test_fraction: float = 0.2) -> DataFrame:
    """Fit a forest on some enrolments as known on ``day`` and predict the others: enrolment key, dv, probability, y_pred.

    ``dv`` is 1 for those that went on to fail or withdraw. Rows are held out by a hash of their key, and the forest
    sees the rest in one fixed order, so that data of later days change no row of the result.
    """
    rows, features = known_features(tables, day)
    outcomes = tables["student_info"].select(*ENROLMENT_KEY, negative_outcome(F.col(OUTCOME)).alias("dv")).distinct()
    split = holdout_flags(rows.join(outcomes, ENROLMENT_KEY), ENROLMENT_KEY, test_fraction, f"warning-{day}")
    parts = int(split.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = rf.stable_input(split.repartition(parts, *ENROLMENT_KEY).sortWithinPartitions(*ENROLMENT_KEY))
    per_split = rf.resolve_max_features("sqrt", len(features))
    model = rf.classifier(TREES, DEPTH, per_split, True).fit(rf.assemble(data.where("not is_test"), features, "dv"))
    held_out = rf.assemble(data.where("is_test"), features, keep=[*ENROLMENT_KEY, "dv"])
    return rf.class1_probability(model, held_out, [*ENROLMENT_KEY, "dv"])
