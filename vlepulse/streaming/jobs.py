"""Streaming and incremental jobs over the click log.

* ``ingest_clicks``: typed click table plus a quarantine of unknown sites.
* ``stream_activity_features``: per-enrolment activity features kept current.
* ``stream_daily_presentation_clicks``: running daily rows, clicks and students per presentation.
* ``FeatureStore``: merge batches of click rows into a stored feature table by enrolment.

Late rows, however late, must still count, so no watermark ever drops state:
activity features are kept as mergeable day bitmaps in a :class:`FeatureStore`,
the days on which a student was seen as bitmaps beside the daily table. Every sink writes one folder per micro-batch id, so
a batch replayed after a restart overwrites its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlepulse.operators.activity import activity_spans, merge_spans, pivot_spans, site_types, typed_clicks
from vlepulse.schemas import ACTIVITY_TYPES, ENROLMENT_KEY, PRESENTATION_KEY, SITE_KEY, per_type_columns, raw_schema
from vlepulse.streaming import keyed_log

DAY_KEY = [*PRESENTATION_KEY, "date"]
#: The most sites that a task keeps in memory to look up the types of its clicks; at least Spark's advisory partition size.
HASHED_SITES = "64m"


def click_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The click log as a stream of Parquet files under ``source``, with its declared schema."""
    return (spark.readStream.schema(raw_schema("student_vle"))
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    def run(batch: DataFrame, batch_id: int) -> None:
        # Where the sites are too many to broadcast, each task looks up its own part of them, rather than sort its clicks.
        batch.sparkSession.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", HASHED_SITES)
        sink(batch, batch_id)

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(run)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_clicks(spark: SparkSession, source: str, sites: DataFrame, out: str, checkpoint: str,
                  files_per_batch: int = 1) -> None:
    """Append typed rows (with activity type) to ``out/typed`` and unknown-site rows to ``out/quarantine``."""
    kinds = site_types(sites).withColumn("_known", F.lit(True))

    def sink(batch: DataFrame, batch_id: int) -> None:
        met = batch.join(kinds, SITE_KEY, "left").persist()  # both tables come from one join
        keyed_log.write_batch(met.where("_known").drop("_known"), f"{out}/typed", batch_id)
        keyed_log.write_batch(met.where("_known is null").drop("_known", "activity_type"), f"{out}/quarantine", batch_id)
        met.unpersist()

    _run(click_stream(spark, source, files_per_batch), sink, checkpoint)


def ingested(spark: SparkSession, out: str, part: str = "typed") -> DataFrame:
    """The stored typed table (or quarantine), without the batch column."""
    cols = ["code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"]
    if part == "typed":
        cols.append("activity_type")
    return keyed_log.read_all(spark, f"{out}/{part}").select(*cols)


def stream_activity_features(spark: SparkSession, source: str, sites: DataFrame, out: str, checkpoint: str,
                             files_per_batch: int = 1, types: list[str] | None = None) -> None:
    """Keep the features stored in ``out`` current: each micro-batch is merged into a :class:`FeatureStore`."""
    store = FeatureStore(spark, out, sites, types)
    _run(click_stream(spark, source, files_per_batch), store.apply, checkpoint)


def features_table(spark: SparkSession, out: str) -> DataFrame:
    """The features that :func:`stream_activity_features` has stored in ``out``."""
    return FeatureStore(spark, out, None).table()


def stream_daily_presentation_clicks(spark: SparkSession, source: str, out: str, checkpoint: str,
                                     files_per_batch: int = 1) -> None:
    """Keep ``out/daily`` current: rows, clicks and distinct students per presentation and day.

    Distinct students are exact: ``out/seen`` marks each student's days as bits, 64 days a row, and a batch adds only
    the days that no earlier batch had. What each batch adds is stored by itself; :func:`daily_table` sums it up.
    """
    student = [*PRESENTATION_KEY, "id_student", "span"]
    day = F.col("date")
    bit = F.coalesce(F.call_function("shiftleft", F.lit(1).cast("bigint"), day.bitwiseAND(63)), F.lit(1).cast("bigint"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        marked = batch.groupBy(*PRESENTATION_KEY, "id_student", F.shiftright(day, 6).alias("span")).agg(
            F.bit_or(bit).alias("days")).withColumn("old", F.lit(0).cast("bigint"))
        if batch_id and keyed_log.has_batches(spark, f"{out}/seen"):
            seen = keyed_log.read_all(spark, f"{out}/seen").where(F.col("batch_id") < batch_id)
            marked = marked.unionByName(seen.select(*student, F.lit(0).cast("bigint").alias("days"), F.col("days").alias("old")))
        added = marked.groupBy(*student).agg(F.bit_or("days").alias("days"), F.bit_or("old").alias("old")).select(
            *student, F.col("days").bitwiseAND(F.bitwise_not("old")).alias("days")).where("days != 0")
        keyed_log.write_batch(added, f"{out}/seen", batch_id)
        new = spark.read.schema(added.schema).parquet(f"{out}/seen/batch_id={batch_id}")
        per_day = F.array(*[F.sum(F.shiftright("days", i).bitwiseAND(1)) for i in range(64)])
        students = new.groupBy(*PRESENTATION_KEY, "span").agg(per_day.alias("_n")).select(
            *PRESENTATION_KEY, "span", F.posexplode("_n").alias("_day", "n_students")).where("n_students > 0").select(
            *PRESENTATION_KEY, (F.col("span") * 64 + F.col("_day")).cast("int").alias("date"),
            F.lit(0).cast("bigint").alias("n_rows"), F.lit(None).cast("bigint").alias("total_clicks"), "n_students")
        totals = batch.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("sum_click").alias("total_clicks"),
                                             F.lit(0).cast("bigint").alias("n_students"))
        keyed_log.write_batch(_daily_sums(totals.unionByName(students)), f"{out}/daily", batch_id)
        batch.unpersist()

    _run(click_stream(spark, source, files_per_batch), sink, checkpoint)


def _daily_sums(days: DataFrame) -> DataFrame:
    return days.groupBy(*DAY_KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "total_clicks", "n_students")])


def daily_table(spark: SparkSession, out: str) -> DataFrame:
    return _daily_sums(keyed_log.read_all(spark, f"{out}/daily"))


class FeatureStore:
    """A stored enrolment feature table that click batches are merged into by enrolment key.

    Beside the features, the store keeps their day bitmaps (:func:`activity_spans`), partitioned by presentation. A
    batch reads and rewrites those of the presentations that it touches, mostly the ones now running; the click log
    and ended presentations are never read again. A ledger records which batch last wrote each presentation, so
    applying the same batch id again is a no-op, and a batch that was cut short starts from the same state.
    """

    _SPANS = "id_student BIGINT, activity_type STRING, span INT, days BIGINT, n_rows BIGINT, clicks BIGINT"
    _PARTITIONS = "batch_id BIGINT, code_module STRING, code_presentation STRING"

    def __init__(self, spark: SparkSession, path: str, sites: DataFrame | None, types: list[str] | None = None):
        self.spark, self.path, self.sites = spark, path.rstrip("/"), sites
        self.types = ACTIVITY_TYPES if types is None else types

    def _ledger(self) -> list:
        """(batch_id, module, presentation) of all batches: a few rows for each, as presentations are few."""
        if not keyed_log.has_batches(self.spark, f"{self.path}/ledger"):
            return []
        return self.spark.read.schema(self._PARTITIONS).parquet(f"{self.path}/ledger").collect()

    def _newest(self, part: str, columns: str, among: set | None = None) -> DataFrame:
        """The newest stored version of each presentation; only their partitions are read."""
        versions: dict = {}
        for r in self._ledger():
            if r["code_module"] is not None and (among is None or r[1:] in among):
                versions[r[1:]] = max(r["batch_id"], versions.get(r[1:], r["batch_id"]))
        schema = f"{columns}, {self._PARTITIONS}"
        if not versions:
            return self.spark.createDataFrame([], schema)
        wanted = F.lit(False)
        for (module, presentation), batch in versions.items():
            wanted = wanted | ((F.col("batch_id") == batch) & (F.col("code_module") == module)
                               & (F.col("code_presentation") == presentation))
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}").where(wanted)

    def apply(self, clicks: DataFrame, batch_id: int) -> bool:
        """Merge one batch; returns False when the batch id was already applied."""
        if batch_id in {r["batch_id"] for r in self._ledger()}:
            return False
        columns = [*ENROLMENT_KEY, "activity_type", "span", "days", "n_rows", "clicks"]
        made = f"{self.path}/batches/batch_id={batch_id}"
        activity_spans(typed_clicks(clicks, self.sites)).write.mode("overwrite").parquet(made)
        new = self.spark.read.schema(f"code_module STRING, code_presentation STRING, {self._SPANS}").parquet(made)
        touched = {tuple(r) for r in new.select(*PRESENTATION_KEY).distinct().collect()}
        before = self._newest("spans", self._SPANS, touched)
        self._write(merge_spans(before.select(columns).unionByName(new.select(columns))), "spans", batch_id)
        if touched:
            merged = (self.spark.read.schema(f"{self._SPANS}, {self._PARTITIONS}").parquet(f"{self.path}/spans")
                      .where(F.col("batch_id") == batch_id))
            self._write(pivot_spans(merged, ENROLMENT_KEY, self.types), "features", batch_id)
        rows = [(batch_id, *key) for key in touched] or [(batch_id, None, None)]
        self.spark.createDataFrame(rows, self._PARTITIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        return True

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        df.write.mode("overwrite").partitionBy(*PRESENTATION_KEY).parquet(f"{self.path}/{part}/batch_id={batch_id}")

    def table(self) -> DataFrame:
        measures = [f"`{c}` {'DOUBLE' if c.startswith('avg') else 'BIGINT'}"
                    for c in [*per_type_columns(self.types), "total_n_days", "avg_total_sum_clicks"]]
        stored = self._newest("features", ", ".join(["id_student BIGINT", *measures]))
        return stored.select(*ENROLMENT_KEY, *per_type_columns(self.types), "total_n_days", "avg_total_sum_clicks")
