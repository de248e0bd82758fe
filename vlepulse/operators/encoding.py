"""Categorical encoding: sorted integer codes and one-hot indicators.

Codes follow the levels' Unicode code-point order (Spark compares strings as
UTF-8 bytes, which orders code points the same way), never meaning or
frequency. The code book is fitted state: it stays a table and is joined to the
coded columns, so that a column may have any number of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.operators.common import collect_bounded

#: Levels that may become indicator columns, each a column of its own.
MAX_INDICATORS = 100_000


def code_book(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, level, code): each distinct non-null level and its 0-based sorted position."""
    present = [c for c in columns if c in df.columns]
    long = df.select(*[F.col(c).cast("string").alias(c) for c in present]).unpivot(
        [], present, "column_name", "level")
    levels = long.where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("code"))


def book_to_dict(book: DataFrame, max_levels: int = MAX_INDICATORS) -> dict[str, dict[str, int]]:
    """The codes by column and level, for uses that need one expression per level."""
    out: dict[str, dict[str, int]] = {}
    for r in collect_bounded(book, max_levels, "code book"):
        out.setdefault(r["column_name"], {})[r["level"]] = r["code"]
    return out


def apply_codes(df: DataFrame, book: DataFrame, columns: list[str] | dict[str, str]) -> DataFrame:
    """Replace each of the ``columns`` by its INT code; a null or unseen level becomes null.

    A mapping names, for each column, the one whose codes in the book it takes. Each column meets its part of the book
    in a join: Spark broadcasts a short list of levels and shuffles a long one.
    """
    listed = columns if isinstance(columns, dict) else {c: c for c in columns}
    joined, coded = df, {}
    for i, (column, name) in enumerate((c, n) for c, n in listed.items() if c in df.columns):
        codes = book.where(F.col("column_name") == name).select(F.col("level").alias(f"_level{i}"), F.col("code").alias(f"_code{i}"))
        joined = joined.join(codes, df[column].cast("string") == F.col(f"_level{i}"), "left")
        coded[column] = F.col(f"_code{i}").alias(column)
    return joined.select(*[coded.get(c, df[c]) for c in df.columns])


def one_hot(df: DataFrame, book: dict[str, dict[str, int]], drop_first: bool = True) -> DataFrame:
    """Append an INT indicator ``<column>_<level>`` per level, skipping the first in sorted order."""
    extra = []
    for c, levels in book.items():
        if c not in df.columns:
            continue
        ordered = sorted(levels, key=levels.get)
        for level in ordered[1:] if drop_first else ordered:
            extra.append(F.when(F.col(c) == F.lit(level), F.lit(1)).otherwise(F.lit(0)).alias(f"{c}_{level}"))
    return df.select("*", *extra)
