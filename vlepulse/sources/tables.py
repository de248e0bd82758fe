"""Raw-table catalog: every export is read with its declared schema.

The exports may be Parquet (the default) or headered CSV; either way the
schema is declared, so column types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlepulse.schemas import RAW_TABLES, raw_schema


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``root`` with its declared schema.

    Parquet columns are matched by name, so the declared order is the output
    order. CSV exports are read with a header and the declared types.
    """
    schema = raw_schema(name)
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(root, name, "parquet"))
    if fmt == "csv":
        from vlepulse.sources.csv import read_typed_csv

        return read_typed_csv(spark, table_path(root, name, "csv"), schema)
    raise ValueError(f"unsupported format: {fmt}")


def read_catalog(spark: SparkSession, root: str, names: list[str] | None = None,
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    """Lazily open each named raw table; nothing is read until an action runs."""
    return {name: read_raw(spark, root, name, fmt) for name in (names or RAW_TABLES)}


def catalog_version(spark: SparkSession, root: str) -> str:
    """A short text that changes whenever a file of the raw tables in ``root`` is added, replaced or removed.

    Spark lists the files with their sizes and times; their contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, name) for name in RAW_TABLES]))
    found = files.agg(F.count("*").alias("n"), F.sum("length").alias("size"),
                      F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("hash")).first()
    return f"{found['n']}-{found['size']}-{found['hash'] & (2 ** 64 - 1):x}"


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` was written to its end: Spark marks it so with its last step."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table. CSV output gets a header and has array columns turned into JSON text."""
    if fmt == "csv":
        from pyspark.sql import types as T

        cols = [
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
        writer = df.select(*cols).write.mode(mode).option("header", True).option("escape", '"')
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(path)
        return
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")  # smaller files than Spark's default
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
