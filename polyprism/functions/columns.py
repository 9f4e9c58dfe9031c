"""Column-level building blocks.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructType

INF = float("inf")

# Characters removed from both ends of a structure string before it is used
# as a join key: space, tab, carriage return and line feed.
KEY_WHITESPACE = " \t\r\n"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip spaces, tabs, CR and LF from both ends (nothing else)."""
    return F.btrim(col(c), F.lit(KEY_WHITESPACE))


def structure_key(c) -> Column:
    """Trimmed structure string, null when missing or empty after trimming."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def is_finite(c) -> Column:
    """True when the value is not null, not NaN and not infinite."""
    return F.coalesce(F.abs(col(c).cast("double")) < F.lit(INF), F.lit(False))


def finite_or_null(c) -> Column:
    """The value as a double when finite, else null."""
    return F.when(is_finite(c), col(c).cast("double"))


def is_missing(c, is_double: bool) -> Column:
    """Null, or NaN for a double column."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def count_literal(s, token: str) -> Column:
    """Non-overlapping, case-sensitive count of a literal token, scanning left to right."""
    s = F.coalesce(col(s), F.lit(""))
    removed = F.length(s) - F.length(F.replace(s, F.lit(token), F.lit("")))
    return (removed / F.lit(len(token))).cast("int")


def digit_count(s) -> Column:
    """Number of ASCII digits."""
    s = F.coalesce(col(s), F.lit(""))
    return (F.length(s) - F.length(F.regexp_replace(s, "[0-9]", ""))).cast("int")


def char_length(s) -> Column:
    """Number of characters, 0 for null."""
    return F.coalesce(F.length(col(s)), F.lit(0)).cast("int")


def distinct_chars(s) -> Column:
    """Number of distinct characters, 0 for null or the empty string."""
    s = F.coalesce(col(s), F.lit(""))
    return F.when(F.length(s) == 0, F.lit(0)).otherwise(
        F.size(F.array_distinct(F.split(s, "")))).cast("int")


def key_hash(key, seed: int | str) -> Column:
    """A 60-bit non-negative hash of ``seed:key`` from md5, stable across engines."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def safe_ratio(a, b, eps: float = 1e-6) -> Column:
    """a / (b + eps), null when the denominator is zero."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double") + F.lit(eps))


def numeric_columns(schema: StructType, exclude=()) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def double_columns(schema: StructType, exclude=()) -> list[str]:
    return [f.name for f in schema.fields
            if isinstance(f.dataType, DoubleType) and f.name not in exclude]


def string_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
