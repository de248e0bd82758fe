"""Helpers shared by operators: small driver-side fits and unpivoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a statistics table to the driver, refusing anything larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to bring it to the driver")
    return rows


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], variable: str = "column_name",
                    value: str = "value", value_type: str = "double") -> DataFrame:
    """Wide to long: one row per input row and column, values cast to one type."""
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(ids, columns, variable, value)
