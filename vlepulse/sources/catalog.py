"""Loading any folder of CSV exports: tables named by their files, with column types found in one pass over the data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vlepulse.sources.csv import CSV_NULL_TOKENS

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


class CsvCatalog(NamedTuple):
    """Tables by name, and a row per column: table_name, column_name, position, data_type, n_rows, n_nulls."""

    tables: dict[str, DataFrame]
    columns: DataFrame


def csv_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """The ``*.csv`` files and folders directly in ``folder``, by their stems; listed by the store that holds them."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {found.getPath().getName()[:-4]: found.getPath().toString() for found in store.globStatus(pattern) or []}


def _read_text(spark: SparkSession, path: str, null_tokens: list[str]) -> DataFrame:
    """Every column as text, with null for the tokens that stand for it."""
    raw = (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
           .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(null_tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns])


def _type_facts(value: Column) -> list[Column]:
    """Nulls, and whether all values are 64-bit integers or numbers; each combines over parts of the data."""
    integer = F.when(value.rlike(_INTEGER), value.try_cast("bigint").isNotNull()).otherwise(value.isNull())
    return [F.count_if(value.isNull()), F.bool_and(F.when(value.isNotNull(), integer)), F.bool_and(value.rlike(_NUMBER))]


def load_csv_folder(spark: SparkSession, folder: str, null_tokens: list[str] | None = None) -> CsvCatalog:
    """Load each ``*.csv`` in ``folder``, a file or a folder of part files, as a table and a temporary view named by its stem.

    Nothing is known of names or columns beforehand. A column is BIGINT if each of its values is a 64-bit integer, else
    DOUBLE if each is a number, else STRING, also where it has no values. One aggregate per table finds that out. Files
    are UTF-8 with a header line, commas and double quotes; other files are ignored. An empty folder has no tables.
    """
    tokens = CSV_NULL_TOKENS if null_tokens is None else null_tokens
    tables, listed = {}, []
    for name, path in sorted(csv_paths(spark, folder).items()):
        text = _read_text(spark, path, tokens)
        facts = [fact.alias(f"f{i}_{j}") for i, c in enumerate(text.columns) for j, fact in enumerate(_type_facts(F.col(f"`{c}`")))]
        row = text.agg(F.count(F.lit(1)).alias("rows"), *facts).first()
        kinds = {}
        for i, column in enumerate(text.columns):
            kinds[column] = "BIGINT" if row[f"f{i}_1"] else "DOUBLE" if row[f"f{i}_2"] else "STRING"
            listed.append((name, column, i + 1, kinds[column], row["rows"], row[f"f{i}_0"]))
        tables[name] = text.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in kinds.items()])
        tables[name].createOrReplaceTempView(f"`{name.replace('`', '``')}`")
    return CsvCatalog(tables, spark.createDataFrame(
        listed, "table_name STRING, column_name STRING, position INT, data_type STRING, n_rows BIGINT, n_nulls BIGINT"))
