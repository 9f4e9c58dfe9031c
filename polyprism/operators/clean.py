"""Cleaning operators for numeric columns: replacement, capping, clipping,
imputation, scaling and audits. Each is a single projection or a small
aggregate followed by a projection."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import INF, finite_or_null, is_finite
from ..session import scratch_path
from .quantiles import exact_quantiles
from .reshape import finite_long


def fill_nonfinite(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Null, NaN and infinite values of ``cols`` become ``value``."""
    return df.withColumns({c: F.when(is_finite(c), F.col(c).cast("double"))
                           .otherwise(F.lit(float(value))) for c in cols})


def cap_infinite(df: DataFrame, cols: list[str], cap: float = 1e6,
                 missing: float = 0.0) -> DataFrame:
    """+inf becomes ``cap``, -inf ``-cap``, null and NaN ``missing``; finite values stay."""
    out = {}
    for c in cols:
        x = F.col(c).cast("double")
        out[c] = (F.when(x == F.lit(INF), F.lit(cap)).when(x == F.lit(-INF), F.lit(-cap))
                  .when(is_finite(x), x).otherwise(F.lit(missing)))
    return df.withColumns(out)


def finite_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose every listed column is finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return df.where(cond)


def clip_values(df: DataFrame, cols: list[str], lo: float = -1e6, hi: float = 1e6) -> DataFrame:
    """Bound values to [lo, hi]; null stays null and NaN stays NaN."""
    out = {}
    for c in cols:
        x = F.col(c)
        out[c] = (F.when(x.isNull() | F.isnan(x), x).when(x < lo, F.lit(lo))
                  .when(x > hi, F.lit(hi)).otherwise(x))
    return df.withColumns(out)


class MedianFill:
    """Fill non-finite values with the exact median of each column's finite
    training values (0.0 if there is none). The fitted values are kept as a
    small JSON document so the same fill applies to scoring rows."""

    def __init__(self, values: dict[str, float]):
        self.values = values

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], exact: bool = True) -> "MedianFill":
        if exact:
            found = {r["column"]: r["qs"][0] for r in
                     exact_quantiles(finite_long(df, cols, name_col="column"), "column", "y", [0.5]).collect()}
        else:
            found = df.agg(*[F.percentile_approx(finite_or_null(c), 0.5, 10000).alias(c) for c in cols]).first()
            found = found.asDict()
        values = {}
        for c in cols:
            v = found.get(c)
            values[c] = float(v) if v is not None and abs(float(v)) < INF else 0.0
        return cls(values)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.when(is_finite(c), F.col(c).cast("double"))
                               .otherwise(F.lit(v)) for c, v in self.values.items()})

    def save(self, spark, path: str | None = None) -> str:
        path = path or scratch_path(spark, "median_fill")
        spark.createDataFrame([(json.dumps(self.values),)], "values string") \
            .write.mode("errorifexists").json(path)
        return path

    @classmethod
    def load(cls, spark, path: str) -> "MedianFill":
        return cls(json.loads(spark.read.json(path).first()["values"]))


def finite_audit(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Per column: counts of null, NaN, +inf and -inf cells, and ok when no NaN or infinity."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"{c}__null"),
                 F.count_if(F.isnan(x)).alias(f"{c}__nan"),
                 F.count_if(x == F.lit(INF)).alias(f"{c}__pos"),
                 F.count_if(x == F.lit(-INF)).alias(f"{c}__neg")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                     F.col(f"{c}__nan").alias("n_nan"), F.col(f"{c}__pos").alias("n_posinf"),
                     F.col(f"{c}__neg").alias("n_neginf")) for c in cols]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select(F.lit(table_name).alias("table_name"), "column_name",
                      *[F.col(c).cast("bigint") for c in ["n_null", "n_nan", "n_posinf", "n_neginf"]],
                      ((F.col("n_nan") + F.col("n_posinf") + F.col("n_neginf")) == 0).alias("ok"))


def assert_all_ok(audit: DataFrame) -> None:
    """Fail when any audited column still holds NaN or infinity."""
    bad = [r["column_name"] for r in audit.where(~F.col("ok")).select("column_name").collect()]
    if bad:
        raise ValueError(f"non-finite values remain in: {', '.join(bad)}")


def max_abs(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Largest finite absolute value per column (1.0 when there is none or it is 0)."""
    row = df.agg(*[F.max(F.abs(finite_or_null(c))).alias(c) for c in cols]).first()
    return {c: float(row[c]) if row[c] else 1.0 for c in cols}


class StandardScale:
    """(x - mean) / scale with the mean and population deviation of finite
    values; scale is 1 for a constant column. Non-finite values become null."""

    def __init__(self, stats: dict[str, tuple]):
        self.stats = stats

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str]) -> "StandardScale":
        # Moments are taken of x / max|x| so that squares of very large
        # finite values do not overflow; the results are scaled back.
        scale = max_abs(df, cols)
        aggs = []
        for c in cols:
            x = finite_or_null(c) / F.lit(scale[c])
            aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
        row = df.agg(*aggs).first()
        stats = {}
        for c in cols:
            m, s = row[f"{c}__m"], row[f"{c}__s"]
            m = None if m is None else m * scale[c]
            s = None if s is None else s * scale[c]
            stats[c] = (m, 1.0 if s is None or s == 0 else float(s))
        return cls(stats)

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (m, s) in self.stats.items():
            if m is None:
                out[c] = F.lit(None).cast("double")
            else:
                out[c] = F.when(is_finite(c), (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
        return df.withColumns(out)


def guard_predictions(df: DataFrame, cols: list[str], fallback: dict[str, float],
                      mode: str = "row") -> DataFrame:
    """Replace non-finite predictions with a per-column fallback.

    Row mode replaces each bad value. Column mode replaces the whole column
    when any value in it is bad; the flags come from one aggregate whose
    result has one value per column.
    """
    if mode == "row":
        return df.withColumns({c: F.when(is_finite(c), F.col(c)).otherwise(F.lit(fallback[c]))
                               for c in cols})
    if mode != "column":
        raise ValueError(f"unknown mode {mode!r}")
    flags = df.agg(*[F.coalesce(F.bool_or(~is_finite(c)), F.lit(False)).alias(c)
                     for c in cols]).first()
    return df.withColumns({c: F.lit(fallback[c]).cast("double") for c in cols if flags[c]})
