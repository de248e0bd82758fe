"""Typed CSV ingest with a quarantine for malformed lines.

Every field is first read as text, so a bad value can never fail the job or be
silently coerced. Null tokens become null, then each field is converted with
``try_cast``; a line with the wrong number of fields, or a non-null field that
does not parse as its declared type, goes to the quarantine with its file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_NULL_TOKENS = ["", "NA", "NaN", "null"]
_CORRUPT = "_corrupt_line"


@dataclass
class CsvIngest:
    typed: DataFrame       # rows that parsed, with the declared schema
    quarantine: DataFrame  # file, line text and reason of every rejected line


def _text_schema(schema: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType(), True) for f in schema.fields]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def _null_tokens(c: Column, tokens: list[str]) -> Column:
    return F.when(c.isin(tokens), F.lit(None)).otherwise(c)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: list[str] | None = None,
               sep: str = ",") -> CsvIngest:
    """Read headered CSV files under ``path`` into typed rows plus a quarantine."""
    tokens = CSV_NULL_TOKENS if null_tokens is None else null_tokens
    raw = (
        spark.read.schema(_text_schema(schema))
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')  # a quote within quotes is doubled
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("nullValue", "\u0000")  # keep empty fields as text; tokens are handled below
        .option("emptyValue", "")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    parsed_cols = []
    bad_flags = []
    for f in schema.fields:
        text = _null_tokens(F.col(f.name), tokens)
        if isinstance(f.dataType, T.StringType):
            value = text
        else:
            value = F.trim(text).try_cast(f.dataType)
            bad_flags.append(F.when(text.isNotNull() & value.isNull(), F.lit(f.name)))
        parsed_cols.append(value.alias(f.name))
    bad_field = F.coalesce(*bad_flags) if bad_flags else F.lit(None).cast("string")
    staged = raw.select(
        *parsed_cols,
        F.col(_CORRUPT),
        F.col("_file"),
        bad_field.alias("_bad_field"),
        F.concat_ws(sep, *[F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields]).alias("_text"),
    )
    ok = F.col(_CORRUPT).isNull() & F.col("_bad_field").isNull()
    typed = staged.where(ok).select(*[f.name for f in schema.fields])
    quarantine = staged.where(~ok).select(
        F.col("_file").alias("file"),
        F.coalesce(F.col(_CORRUPT), F.col("_text")).alias("line"),
        F.when(F.col(_CORRUPT).isNotNull(), F.lit("field_count"))
        .otherwise(F.concat(F.lit("unparsable:"), F.col("_bad_field"))).alias("reason"),
    )
    return CsvIngest(typed=typed, quarantine=quarantine)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Only the typed rows of :func:`ingest_csv`."""
    return ingest_csv(spark, path, schema).typed
