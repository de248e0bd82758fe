"""The outcome classifier: tune, split, fit, evaluate, score and explain.

Artifacts live in one work folder under the shared checkpoint folder: the
grid table (which records the best setting), the fitted model, the prediction
table and the explanations. Later steps reuse what earlier steps stored, so
scoring or explaining never re-tunes when a tuned model already exists. What a
lost run left half-written is made again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.ml import forest as rf
from vlepulse.ml.shapley import explain_forest
from vlepulse.ml.trees import node_table
from vlepulse.operators.metrics import classification_metrics
from vlepulse.operators.sampling import holdout_flags, stratified_folds, uniform_sample
from vlepulse.schemas import CLASSIFIER_FEATURES, ENROLMENT_KEY
from vlepulse.session import work_path
from vlepulse.sources.tables import is_finished, write_table

SAMPLE_ROWS = 1500
HOLDOUT_SEED = "101"
FOLD_SEED = "folds"
SAMPLE_SEED = "explain"


def workdir_for(spark: SparkSession, source_root: str, version: str) -> str:
    """The outcome work folder for one state (``version``) of one set of raw tables."""
    digest = hashlib.md5(f"{source_root.rstrip('/')} {version}".encode()).hexdigest()[:12]
    return work_path(spark, f"outcome-{digest}")


@dataclass
class OutcomeJob:
    spark: SparkSession
    features: DataFrame   # enrolment key, 13 more features, dv
    work: str

    # ---- splits -------------------------------------------------------------------------------
    def folds(self, k: int = 5) -> DataFrame:
        return stratified_folds(self.features, ENROLMENT_KEY, "dv", k, FOLD_SEED)

    def holdout(self) -> DataFrame:
        return holdout_flags(self.features, ENROLMENT_KEY, 0.2, HOLDOUT_SEED)

    def sample(self) -> DataFrame:
        return uniform_sample(self.features, ENROLMENT_KEY, SAMPLE_ROWS, SAMPLE_SEED)

    # ---- tuning -------------------------------------------------------------------------------
    def tune(self, grid: dict | None = None) -> DataFrame:
        """Grid table over all rows (tuning precedes the split); stored with the best setting marked."""
        folds = rf.numeric_features(self.folds(), CLASSIFIER_FEATURES)
        data = rf.assemble(folds, CLASSIFIER_FEATURES, "dv", keep=["fold", *CLASSIFIER_FEATURES])
        result = rf.grid_search(data, CLASSIFIER_FEATURES, "fold", grid)
        write_table(result.table, f"{self.work}/grid")
        return self.spark.read.parquet(f"{self.work}/grid")

    def grid_table(self) -> DataFrame:
        path = f"{self.work}/grid"
        return self.spark.read.parquet(path) if is_finished(self.spark, path) else self.tune()

    def best_setting(self) -> dict:
        row = self.grid_table().where("is_best").first()
        return row.asDict()

    # ---- fit and predict ----------------------------------------------------------------------
    def fit(self) -> RandomForestClassificationModel:
        """Fit the best setting on the training rows; save the model and the prediction table."""
        split = self.holdout()
        model = rf.fit_classifier(split.where(~F.col("is_test")), CLASSIFIER_FEATURES, "dv", self.best_setting(),
                                  f"{self.work}/model")
        test = rf.assemble(rf.spread(split.where(F.col("is_test"))), CLASSIFIER_FEATURES, "dv",
                           keep=[*ENROLMENT_KEY, "dv", *CLASSIFIER_FEATURES[1:]])
        scored = rf.class1_probability(model, test, [*ENROLMENT_KEY, "dv", *CLASSIFIER_FEATURES[1:]])
        preds = scored.select(*ENROLMENT_KEY, F.col("dv").alias("y_test"), "y_pred", "probability",
                              *CLASSIFIER_FEATURES[1:])
        write_table(preds, f"{self.work}/predictions")
        return model

    def model(self) -> RandomForestClassificationModel:
        path = f"{self.work}/model"
        if is_finished(self.spark, f"{path}/metadata"):  # the part written last
            return RandomForestClassificationModel.load(path)
        return self.fit()

    def predictions(self) -> DataFrame:
        path = f"{self.work}/predictions"
        if not is_finished(self.spark, path):
            self.fit()
        return self.spark.read.parquet(path).select(*ENROLMENT_KEY, "y_test", "y_pred", "probability")

    def importances(self) -> DataFrame:
        return rf.importances(self.model(), CLASSIFIER_FEATURES)

    def score_all(self, out: str | None = None) -> DataFrame:
        """Apply the saved forest to every encoded enrolment; optionally store the scores."""
        model = self.model()
        data = rf.assemble(rf.spread(self.features), CLASSIFIER_FEATURES, keep=ENROLMENT_KEY)
        scores = rf.class1_probability(model, data, ENROLMENT_KEY)
        if out:
            write_table(scores, out)
        return scores

    def report(self) -> DataFrame:
        """(section, item, value): importances, confusion counts and hold-out metrics."""
        imp = self.importances().select(F.lit("importance").alias("section"), F.col("feature").alias("item"),
                                        F.col("importance").alias("value"))
        m = classification_metrics(self.predictions(), "y_test", "y_pred")
        conf = m.select(F.explode(F.array(*[
            F.struct(F.lit("confusion").alias("section"), F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
            for c in ("tn", "fp", "fn", "tp")])).alias("r")).select("r.*")
        met = m.select(F.explode(F.array(*[
            F.struct(F.lit("metric").alias("section"), F.lit(item).alias("item"), F.col(c).alias("value"))
            for item, c in (("f1", "f1"), ("roc_auc", "roc_auc_hard"), ("accuracy", "accuracy"))])).alias("r")).select(
            "r.*")
        return imp.unionByName(conf).unionByName(met)

    # ---- explanations -------------------------------------------------------------------------
    def explain(self) -> DataFrame:
        """Class-1 Shapley values of the sampled enrolments; stored in the work folder."""
        path = f"{self.work}/shapley"
        model = self.model()
        nodes = node_table(self.spark, f"{self.work}/model")
        values = explain_forest(nodes, self.sample(), ENROLMENT_KEY, CLASSIFIER_FEATURES, model.getNumTrees)
        write_table(values, path)
        return self.spark.read.parquet(path)


def local_waterfall(values: DataFrame, sample: DataFrame, position: int = 1,
                    key: list[str] | None = None) -> DataFrame:
    """One sampled row's class-0 explanation with contributions ordered by size and running totals.

    The row is the sample's ``position``-th (0-based) by its sampling rank.
    """
    from vlepulse.operators.sampling import hash_rank

    key = key or ENROLMENT_KEY

    ranked = hash_rank(sample.select(*key), key, SAMPLE_SEED)
    chosen = ranked.where(F.col("_rank") == position).select(*key)
    one = values.join(chosen, key, "inner")
    contrib = -F.col("phi")
    order = Window.partitionBy(*key).orderBy(F.desc(F.abs(contrib)), F.asc("feature"))
    running = Window.partitionBy(*key).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    staged = one.select(*key, "feature", "value", contrib.alias("contribution"),
                        F.row_number().over(order).cast("int").alias("position"),
                        (1 - F.col("base_value")).alias("base"))
    return staged.withColumn("running", F.col("base") + F.sum("contribution").over(running)).select(
        *key, "feature", "value", "contribution", "position", "base", "running")


def top_features(values: DataFrame, k: int = 11) -> DataFrame:
    """The ``k`` features with the greatest mean |phi| over the sampled rows, ranked (ties by name)."""
    means = values.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    w = Window.orderBy(F.desc("mean_abs_phi"), F.asc("feature"))
    return means.select("feature", "mean_abs_phi", F.row_number().over(w).cast("int").alias("rank")).where(
        F.col("rank") <= k)


def summary_points(values: DataFrame, k: int = 11) -> DataFrame:
    """Value and class-1 contribution of every explained row for each of the :func:`top_features`, with the feature's rank."""
    ranks = top_features(values, k).select("feature", "rank")  # k rows
    return values.join(F.broadcast(ranks), "feature").select(
        *ENROLMENT_KEY, "feature", "rank", F.col("value").cast("double").alias("value"), "phi")
