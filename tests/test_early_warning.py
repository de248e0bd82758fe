"""Early warnings: later knowledge must not reach them. Clicks and withdrawals of later days are made up for the test."""

from pyspark.sql import functions as F

from vlepulse.operators.metrics import probability_auc
from vlepulse.plans.early_warning import early_warnings, known_features
from vlepulse.sources.tables import read_catalog

DAY = 60


def test_later_days_change_nothing(spark, data_dir):
    tables = read_catalog(spark, f"{data_dir}/sf0.01")
    got = early_warnings(tables, DAY).cache()
    registered = tables["student_registration"].where(
        f"coalesce(date_registration, 0) <= {DAY} and coalesce(date_unregistration, {DAY + 1}) > {DAY}")
    n = tables["student_info"].distinct().join(registered, ["code_module", "code_presentation", "id_student"], "left_semi").count()
    assert got.count() == -(-n // 5) and probability_auc(got, "dv", "probability").first()["auc"] > 0.6
    assert got.where("y_pred <> cast(probability > 0.5 as int)").count() == 0

    clicks, registration = tables["student_vle"], tables["student_registration"]
    early = clicks.where(F.col("date") <= DAY)
    changed = tables | {
        "student_vle": early.unionByName(early.where("id_student % 3 = 0").withColumn("date", F.lit(DAY + 1))).repartition(5),
        "student_registration": registration.withColumn("date_unregistration", F.when(
            F.col("date_unregistration") > DAY, F.col("date_unregistration") + 7).otherwise(F.col("date_unregistration")))}
    assert sorted(map(tuple, early_warnings(changed, DAY).collect())) == sorted(map(tuple, got.collect()))


def test_features_hold_what_is_known(spark, data_dir):
    rows, features = known_features(read_catalog(spark, f"{data_dir}/sf0.001"), DAY)
    assert not {"final_result", "date_unregistration", "id_student"} & set(features)
    assert {"imd_band", "date_registration", "n_days_quiz", "total_n_days", "code_presentation_code"} <= set(features)
    assert rows.where("total_n_days is null").count() == 0
    assert rows.agg(F.max("total_n_days")).first()[0] <= DAY + 60
