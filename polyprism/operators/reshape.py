"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_finite


def to_long(df: DataFrame, id_cols: list[str], value_cols: list[str],
            name_col: str = "target", value_col: str = "y") -> DataFrame:
    """One row per input row and value column, values cast to double.

    This is a projection (Expand), so it adds no shuffle; aggregates over the
    result are combined map-side before any exchange.
    """
    casted = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return casted.unpivot(id_cols, value_cols, name_col, value_col)


def finite_long(df: DataFrame, value_cols: list[str], id_cols=(),
                name_col: str = "target", value_col: str = "y") -> DataFrame:
    """Long form restricted to finite values."""
    long = to_long(df, list(id_cols), value_cols, name_col, value_col)
    return long.where(is_finite(value_col))


def pivot_wide(long: DataFrame, key: str, name_col: str, value_col: str,
               names: list[str], fill: float | None = 0.0) -> DataFrame:
    """One row per key with one column per name in the given order."""
    wide = long.groupBy(key).pivot(name_col, names).agg(F.first(value_col))
    out = wide.select(key, *[F.col(n).cast("double").alias(n) for n in names])
    return out.fillna(fill, subset=names) if fill is not None else out
