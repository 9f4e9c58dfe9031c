"""Grouped descriptive statistics over long-form data ``(group, value)``.

Every statistic is an aggregate with a map-side partial step, so the
exchange carries one small buffer per group and partition rather than rows.
Medians and quartiles are exact and come from narrowed ranges of values.
Per-group results that are joined back (fences, means) are bounded by the
number of groups, which is the number of profiled columns, so they are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles

def corrected_moments(n: Column, g1: Column, g2: Column, sd_pop: Column):
    """Bias-corrected skewness and excess kurtosis from population g1 and g2.

    Null below 3 (skewness) or 4 (kurtosis) values, 0 for a constant column.
    """
    n = n.cast("double")
    skew = (F.when(n < 3, F.lit(None).cast("double"))
            .when(sd_pop == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None).cast("double"))
            .when(sd_pop == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))
    return skew, kurt


def moments(long: DataFrame, group: str, value: str) -> DataFrame:
    """n, mean, sample std, min, max, median and corrected skewness and kurtosis per group."""
    agg = long.groupBy(group).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.stddev_pop(value).alias("std_pop"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.skewness(value).alias("g1"),
        F.kurtosis(value).alias("g2"),
    )
    medians = exact_quantiles(long, group, value, [0.5]).select(group, F.col("qs")[0].alias("median"))
    agg = agg.join(F.broadcast(medians), group, "left")
    skew, kurt = corrected_moments(F.col("n"), F.col("g1"), F.col("g2"), F.col("std_pop"))
    return agg.withColumns({"skewness": skew, "kurtosis": kurt}).drop("g1", "g2")


def iqr_fences(long: DataFrame, group: str, value: str) -> DataFrame:
    """Q1, Q3 and the 1.5 and 3 IQR fences per group."""
    q = exact_quantiles(long, group, value, [0.25, 0.75]).select(
        group, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({
        "mild_lo": F.col("q1") - 1.5 * iqr, "mild_hi": F.col("q3") + 1.5 * iqr,
        "ext_lo": F.col("q1") - 3 * iqr, "ext_hi": F.col("q3") + 3 * iqr,
    })


def iqr_outlier_counts(long: DataFrame, group: str, value: str) -> DataFrame:
    """Mild (beyond 1.5 IQR, not extreme) and extreme (beyond 3 IQR) counts per group."""
    fences = iqr_fences(long, group, value)
    x = F.col(value)
    extreme = (x < F.col("ext_lo")) | (x > F.col("ext_hi"))
    mild = ((x < F.col("mild_lo")) | (x > F.col("mild_hi"))) & ~extreme
    counts = long.join(F.broadcast(fences.select(group, "mild_lo", "mild_hi", "ext_lo", "ext_hi")),
                       group).groupBy(group).agg(
        F.count_if(mild).alias("mild"), F.count_if(extreme).alias("extreme"))
    return fences.select(group, "n", "q1", "q3").join(counts, group, "left").fillna(
        0, subset=["mild", "extreme"])


def zscore_counts(long: DataFrame, group: str, value: str) -> DataFrame:
    """Counts of |z| > 2 and |z| > 3 with the sample deviation; 0 for a constant group."""
    st = long.groupBy(group).agg(F.count(value).alias("n"), F.avg(value).alias("mu"),
                                 F.stddev_samp(value).alias("sd"))
    z = F.abs(F.try_divide(F.col(value) - F.col("mu"), F.col("sd")))
    counts = long.join(F.broadcast(st.select(group, "mu", "sd")), group).groupBy(group).agg(
        F.count_if(F.coalesce(z > 2, F.lit(False))).alias("over2"),
        F.count_if(F.coalesce(z > 3, F.lit(False))).alias("over3"))
    return st.select(group, "n").join(counts, group, "left").fillna(0, subset=["over2", "over3"])


def equal_width_bins(long: DataFrame, group: str, value: str, bins: int,
                     const_bins: int = 1, extra: dict | None = None) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    Bins run from the group's min to max, closed on the left except the last,
    which also holds the max. A constant group gets ``const_bins`` bins of zero
    width with every value in bin 0. Output: group, bin, lo, hi, n, width,
    total.
    """
    extra = extra or {}
    rng = long.groupBy(group).agg(F.min(value).alias("vmin"), F.max(value).alias("vmax"),
                                  F.count(value).alias("total"))
    nb = F.when(F.col("vmax") > F.col("vmin"), F.lit(bins)).otherwise(F.lit(const_bins))
    rng = rng.withColumn("nb", nb).withColumn(
        "width", (F.col("vmax") - F.col("vmin")) / F.col("nb"))
    b = F.when(F.col("width") > 0,
               F.least(F.floor((F.col(value) - F.col("vmin")) / F.col("width")),
                       F.col("nb") - 1)).otherwise(F.lit(0)).cast("int")
    counts = (long.join(F.broadcast(rng.select(group, "vmin", "width", "nb")), group)
              .groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"),
                                                  *[e.alias(k) for k, e in extra.items()]))
    grid = rng.select(group, "vmin", "vmax", "width", "nb", "total",
                      F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
    lo = F.col("vmin") + F.col("bin") * F.col("width")
    hi = F.when(F.col("bin") == F.col("nb") - 1, F.col("vmax")).otherwise(
        F.col("vmin") + (F.col("bin") + 1) * F.col("width"))
    return (grid.join(counts, [group, "bin"], "left")
            .select(group, "bin", lo.alias("lo"), hi.alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "width", "total", *extra.keys()))
