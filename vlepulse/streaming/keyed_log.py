"""A keyed, log-structured table written one micro-batch at a time.

Each batch is written to its own ``batch_id=<n>`` folder with overwrite, so a
batch replayed after a restart replaces itself: nothing is lost or written
twice. Readers resolve the newest row per key; the log can be compacted into
a snapshot at any time. Rows are also bucketed by a hash of the key so that
reads for a set of keys can prune buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def bucket_of(keys: list[str], buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, keys: list[str] | None = None) -> None:
    """Write one batch's rows (replacing any earlier attempt of the same batch)."""
    out = df.withColumn("_bucket", bucket_of(keys)) if keys else df
    writer = out.write.mode("overwrite")
    if keys:
        writer = writer.partitionBy("_bucket")
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_all(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row of every batch, with its ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


def latest(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest version of each key across batches."""
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def has_batches(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
