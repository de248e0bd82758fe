"""Scalar column expressions: code splitting, flags, targets, lenient casts, hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vlepulse.schemas import CLICKS_PREFIX, DAYS_PREFIX, NEGATIVE_OUTCOMES


def strip_all_whitespace(c: Column) -> Column:
    """Remove every white-space character (Unicode aware), not only the ends."""
    return F.regexp_replace(c, r"(?U)\s+", "")


def period_year(code: Column) -> Column:
    """The year of a presentation code such as ``2013J``: its first four characters."""
    return F.substring(strip_all_whitespace(code), 1, 4)


def period_semester(code: Column) -> Column:
    """The start-of-year letter of a presentation code: its last character."""
    s = strip_all_whitespace(code)
    return F.when(F.length(s) > 0, F.substring(s, -1, 1)).otherwise(s)


def binarize(c: Column) -> Column:
    """1 when the value is above 0, else 0; a null counts as not above 0."""
    return F.when(c > 0, F.lit(1)).otherwise(F.lit(0))


def negative_outcome(label: Column, negatives: list[str] | None = None) -> Column:
    """1 for a failing or withdrawn outcome label, else 0 (decided on labels, never on codes)."""
    return F.when(label.isin(negatives or NEGATIVE_OUTCOMES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def lenient_number(c: Column, to: str = "double") -> Column:
    """Parse a value as a number; anything that does not parse becomes null."""
    return c.cast("string").try_cast(to)


def prefixed(df: DataFrame, prefixes: list[str], fixed: list[str] | None = None) -> list[str]:
    """The fixed columns that exist, then every column starting with one of the prefixes, in table order."""
    cols = [c for c in (fixed or []) if c in df.columns]
    return cols + [c for c in df.columns if c.startswith(tuple(prefixes)) and c not in cols]


def activity_columns(df: DataFrame) -> list[str]:
    """The per-type activity columns present in a table, in table order."""
    return [c for c in df.columns if c.startswith((DAYS_PREFIX, CLICKS_PREFIX))]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def uniform_hash(seed: str, *cols: str | Column) -> Column:
    """A repeatable pseudo-random 32-bit integer per row, derived from its key.

    The first 8 hex digits of md5(seed || '|' || key) read as an integer. It
    depends only on the key values, never on row order or partitioning.
    """
    key = F.concat_ws("|", *[F.col(c) if isinstance(c, str) else c for c in cols])
    digest = F.md5(F.concat(F.lit(seed + "|"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
