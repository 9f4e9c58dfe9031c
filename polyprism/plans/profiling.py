"""Profiling jobs: coverage, missing values, duplicates, cardinality,
distributions, outliers and histograms of the training and descriptor tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType
from pyspark.sql.window import Window

from .. import TARGETS
from ..functions.columns import is_finite, is_missing, numeric_columns, structure_key, trim_ws
from ..functions.distributions import normal_quantile, sql_normal_quantile
from ..operators import stats
from ..operators.quantiles import exact_quantiles
from ..operators.rank import global_row_number
from ..operators.reshape import finite_long, to_long
from ..session import materialize
from ..sources import tables
from .common import (DESC_NUMERICS, SQL_TRIM, sql_finite, sql_targets_long)


def _target_position():
    return F.array_position(F.array(*[F.lit(t) for t in TARGETS]), F.col("target"))


def _finite_targets(tr: DataFrame) -> DataFrame:
    return finite_long(tr, TARGETS)


_SQL_FINITE_TARGETS = (f"(SELECT target, y FROM ({sql_targets_long()}) "
                       "WHERE coalesce(isfinite(y), false))")


def _scaled_long(df: DataFrame, cols: list[str], name_col: str = "column") -> DataFrame:
    """Finite values in long form divided by their column's largest |value|.

    Moment-based statistics are scale-invariant, and dividing first keeps
    squares of very large finite values from overflowing. Columns ``scale``
    and ``y`` are returned; multiply by ``scale`` to get original units.
    """
    long = finite_long(df, cols, name_col=name_col)
    mx = long.groupBy(name_col).agg(F.max(F.abs("y")).alias("scale"))
    mx = mx.withColumn("scale", F.when(F.col("scale") > 0, F.col("scale")).otherwise(1.0))
    # One row per column: a bounded broadcast.
    return long.join(F.broadcast(mx), name_col).withColumn("y", F.col("y") / F.col("scale"))


# ---------------------------------------------------------------- coverage


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: finite-label count, percent of all rows and mean."""
    tr = tables.train(spark, data_dir)
    long = to_long(tr, [], TARGETS)
    out = long.groupBy("target").agg(
        F.count_if(is_finite("y")).alias("n_labels"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(is_finite("y"), F.col("y"))).alias("mean"))
    return out.select("target", "n_labels",
                      (100.0 * F.col("n_labels") / F.col("rows")).alias("pct"), "mean")


LABEL_COVERAGE_SQL = (
    f"SELECT target, count(*) FILTER (WHERE coalesce(isfinite(y), false)) AS n_labels, "
    "100.0 * count(*) FILTER (WHERE coalesce(isfinite(y), false)) / count(*) AS pct, "
    "avg(y) FILTER (WHERE coalesce(isfinite(y), false)) AS mean "
    f"FROM ({sql_targets_long()}) GROUP BY target")


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form labels: one row per training row and target whose value is not null or NaN."""
    tr = tables.train(spark, data_dir)
    long = to_long(tr, ["id"], TARGETS)
    return long.where(~is_missing("y", True))


LABELLED_ROWS_SQL = (f"SELECT id, target, y FROM ({sql_targets_long()}) "
                     "WHERE y IS NOT NULL AND NOT isnan(y)")


def best_covered_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target with the most non-null, non-NaN labels; ties go to the earlier target."""
    tr = tables.train(spark, data_dir)
    counts = tr.agg(*[F.count_if(~is_missing(t, True)).alias(t) for t in TARGETS])
    long = counts.unpivot([], TARGETS, "target", "n_labels")
    return (long.withColumn("pos", _target_position()).orderBy(F.col("n_labels").desc(), "pos")
            .limit(1).select("target", F.col("n_labels").cast("bigint")))


BEST_COVERED_TARGET_SQL = (
    f"SELECT target, count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS n_labels "
    f"FROM ({sql_targets_long()}) GROUP BY target "
    "ORDER BY n_labels DESC, list_position(['Tg','FFV','Tc','Density','Rg'], target) LIMIT 1")


def model_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model family per target from its finite-label count: mean, forest or boosting."""
    tr = tables.train(spark, data_dir)
    counts = tr.agg(*[F.count_if(is_finite(t)).alias(t) for t in TARGETS])
    long = counts.unpivot([], TARGETS, "target", "n_labels")
    n = F.col("n_labels")
    return long.select("target", n.cast("bigint").alias("n_labels"),
                       F.when(n < 10, "mean").when(n < 100, "forest").otherwise("boosting")
                       .alias("model"))


MODEL_BY_SIZE_SQL = (
    "SELECT target, n_labels, CASE WHEN n_labels < 10 THEN 'mean' WHEN n_labels < 100 "
    "THEN 'forest' ELSE 'boosting' END AS model FROM (SELECT target, "
    "count(*) FILTER (WHERE coalesce(isfinite(y), false)) AS n_labels "
    f"FROM ({sql_targets_long()}) GROUP BY target)")


# ---------------------------------------------------------- table overview


def _is_double(df, c):
    return isinstance(df.schema[c].dataType, DoubleType)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells, duplicate rows, column kinds and logical size."""
    tr = tables.train(spark, data_dir)
    cols = tr.columns
    numeric = [c for c in cols if isinstance(tr.schema[c].dataType, NumericType)]
    strings = [c for c in cols if isinstance(tr.schema[c].dataType, StringType)]
    missing = sum((is_missing(c, _is_double(tr, c)).cast("long") for c in cols), F.lit(0))
    str_bytes = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in strings),
                    F.lit(0))
    # Duplicates: group by every column, combined map-side; a row repeated
    # many times collapses before the exchange.
    groups = tr.groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    dup = groups.agg(F.sum(F.col("k") - 1).alias("duplicate_rows"))
    main = tr.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(missing).alias("missing_cells"),
                  F.sum(str_bytes).alias("str_bytes"))
    out = main.join(dup, how="inner")
    return out.select(
        "n_rows", F.lit(len(cols)).alias("n_columns"),
        F.coalesce("missing_cells", F.lit(0)).cast("bigint").alias("missing_cells"),
        F.try_divide(100.0 * F.col("missing_cells"), F.col("n_rows") * len(cols)).alias("missing_pct"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.lit(len(numeric)).alias("numeric_columns"), F.lit(len(strings)).alias("string_columns"),
        (F.col("n_rows") * 8 * len(numeric) + F.coalesce("str_bytes", F.lit(0)))
        .cast("bigint").alias("logical_bytes"))


def _sql_missing(c, dbl):
    return f"({c} IS NULL OR isnan({c}))" if dbl else f"({c} IS NULL)"


_TRAIN_COLS = [("id", False), ("SMILES", False)] + [(t, True) for t in TARGETS]

TABLE_OVERVIEW_SQL = (
    "SELECT count(*) AS n_rows, 7 AS n_columns, "
    "sum(" + " + ".join(f"CAST({_sql_missing(c, d)} AS BIGINT)" for c, d in _TRAIN_COLS) +
    ") AS missing_cells, 100.0 * sum(" + " + ".join(
        f"CAST({_sql_missing(c, d)} AS BIGINT)" for c, d in _TRAIN_COLS) + ") / (count(*) * 7) "
    "AS missing_pct, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polymer_train)) "
    "AS duplicate_rows, 6 AS numeric_columns, 1 AS string_columns, "
    "count(*) * 48 + coalesce(sum(octet_length(encode(SMILES))), 0) AS logical_bytes "
    "FROM polymer_train")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: missing count and percent, type, distinct values and rank by missingness."""
    tr = tables.train(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in tr.columns:
        dbl = _is_double(tr, c)
        aggs += [F.count_if(is_missing(c, dbl)).alias(f"{c}__miss"),
                 F.count_distinct(F.when(~is_missing(c, dbl), F.col(c))).alias(f"{c}__uniq")]
    wide = tr.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"),
                     F.col(f"{c}__miss").cast("bigint").alias("missing_count"),
                     F.lit(tr.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"{c}__uniq").cast("bigint").alias("unique_values"))
            for i, c in enumerate(tr.columns)]
    long = wide.select("__rows", F.explode(F.array(*rows)).alias("r")).select("__rows", "r.*")
    w = Window.orderBy(F.col("missing_count").desc(), "pos")
    return long.select("column", "missing_count",
                       (100.0 * F.col("missing_count") / F.col("__rows")).alias("missing_percentage"),
                       "data_type", "unique_values", F.row_number().over(w).alias("rank"))


MISSING_PROFILE_SQL = (
    "SELECT col AS \"column\", missing_count, 100.0 * missing_count / rows AS missing_percentage, "
    "data_type, unique_values, CAST(row_number() OVER (ORDER BY missing_count DESC, pos) AS INTEGER) AS rank "
    "FROM (" + " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS col, count(*) FILTER (WHERE {_sql_missing(c, d)}) AS missing_count, "
        f"count(*) AS rows, '{'double' if d else ('string' if c == 'SMILES' else 'bigint')}' AS data_type, "
        f"count(DISTINCT CASE WHEN NOT {_sql_missing(c, d)} THEN {c} END) AS unique_values FROM polymer_train"
        for i, (c, d) in enumerate(_TRAIN_COLS)) + ")")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest row-wise lists of missing columns, with counts and percent."""
    tr = tables.train(spark, data_dir)
    cols = tr.columns
    pattern = F.filter(F.array(*[F.when(is_missing(c, _is_double(tr, c)), F.lit(c))
                                 for c in cols]), lambda x: x.isNotNull())
    rows = tr.count()
    counts = tr.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.array_join("missing_columns", ",")).limit(10)
    return top.select("missing_columns", "n",
                      (100.0 * F.col("n") / F.lit(rows)).alias("pct") if rows else
                      F.lit(None).cast("double").alias("pct"))


MISSING_PATTERNS_SQL = (
    "SELECT missing_columns, n, 100.0 * n / (SELECT count(*) FROM polymer_train) AS pct FROM ("
    "SELECT list_filter([" + ", ".join(
        f"CASE WHEN {_sql_missing(c, d)} THEN '{c}' END" for c, d in _TRAIN_COLS) +
    "], lambda x: x IS NOT NULL) AS missing_columns, count(*) AS n FROM polymer_train GROUP BY 1) "
    "ORDER BY n DESC, array_to_string(missing_columns, ',') LIMIT 10")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: rows, distinct rows and duplicates over all columns."""
    out = None
    for name in ["polymer_train", "polymer_test", "extra_labels", "supplied_descriptors"]:
        df = tables.read_table(spark, data_dir, name)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
        one = groups.agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
            F.lit(name).alias("table_name"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_distinct").cast("bigint"),
            F.coalesce(F.col("n_rows") - F.col("n_distinct"), F.lit(0)).cast("bigint")
            .alias("duplicates"))
        out = one if out is None else out.unionByName(one)
    return out


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates"
    for t in ["polymer_train", "polymer_test", "extra_labels", "supplied_descriptors"])


def cardinality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant, high-cardinality string and candidate-key flags per column."""
    prof = missing_profile(spark, data_dir)
    rows = tables.train(spark, data_dir).count()
    n = F.col("unique_values")
    return prof.select("column", n.alias("n_distinct"), (n <= 1).alias("is_constant"),
                       ((F.col("data_type") == "string") & (n > F.lit(rows) / 2))
                       .alias("high_cardinality"), (n == F.lit(rows)).alias("candidate_key"))


CARDINALITY_FLAGS_SQL = (
    "SELECT \"column\", unique_values AS n_distinct, unique_values <= 1 AS is_constant, "
    "data_type = 'string' AND unique_values > (SELECT count(*) FROM polymer_train) / 2 AS high_cardinality, "
    "unique_values = (SELECT count(*) FROM polymer_train) AS candidate_key FROM ("
    + MISSING_PROFILE_SQL + ")")


# ----------------------------------------------------------- distributions


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: quartiles and mild and extreme IQR outlier counts."""
    long = _finite_targets(tables.train(spark, data_dir))
    return stats.iqr_outlier_counts(long, "target", "y").select(
        "target", "n", "q1", "q3", F.col("mild").cast("bigint"), F.col("extreme").cast("bigint"))


def _sql_iqr(src: str, group: str) -> str:
    return (
        f"WITH q AS (SELECT {group} AS g, count(*) AS n, quantile_cont(y, 0.25) AS q1, "
        f"quantile_cont(y, 0.75) AS q3 FROM {src} GROUP BY {group}) "
        f"SELECT q.g, q.n, q.q1, q.q3, "
        f"count(*) FILTER (WHERE (y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) "
        f"AND NOT (y < q1 - 3 * (q3 - q1) OR y > q3 + 3 * (q3 - q1))) AS mild, "
        f"count(*) FILTER (WHERE y < q1 - 3 * (q3 - q1) OR y > q3 + 3 * (q3 - q1)) AS extreme "
        f"FROM {src} s JOIN q ON s.{group} = q.g GROUP BY q.g, q.n, q.q1, q.q3")


IQR_OUTLIERS_SQL = _sql_iqr(_SQL_FINITE_TARGETS, "target").replace("SELECT q.g,", "SELECT q.g AS target,", 1)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: counts of values beyond two and three sample deviations."""
    long = _finite_targets(tables.train(spark, data_dir))
    return stats.zscore_counts(long, "target", "y").select(
        "target", "n", F.col("over2").cast("bigint"), F.col("over3").cast("bigint"))


def _sql_z(src: str, group: str) -> str:
    return (
        f"WITH s AS (SELECT {group} AS g, count(*) AS n, avg(y) AS mu, stddev_samp(y) AS sd "
        f"FROM {src} GROUP BY {group}) SELECT s.g, s.n, "
        f"count(*) FILTER (WHERE sd > 0 AND abs((y - mu) / sd) > 2) AS over2, "
        f"count(*) FILTER (WHERE sd > 0 AND abs((y - mu) / sd) > 3) AS over3 "
        f"FROM {src} x JOIN s ON x.{group} = s.g GROUP BY s.g, s.n")


ZSCORE_OUTLIERS_SQL = _sql_z(_SQL_FINITE_TARGETS, "target").replace("SELECT s.g,", "SELECT s.g AS target,", 1)


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: count, mean, median, deviation, range, shape, cv and outlier counts."""
    long = _finite_targets(tables.train(spark, data_dir))
    m = stats.moments(long, "target", "y")
    iqr = stats.iqr_outlier_counts(long, "target", "y").select(
        "target", (F.col("mild") + F.col("extreme")).cast("bigint").alias("iqr_outliers"))
    z = stats.zscore_counts(long, "target", "y").select(
        "target", F.col("over2").cast("bigint").alias("z2_outliers"))
    cv = F.when(F.col("mean") == 0, F.lit(float("inf"))).otherwise(
        F.try_divide(F.col("std"), F.col("mean")))
    return (m.join(iqr, "target").join(z, "target")
            .select("target", "n", "mean", "median", "std", "min", "max",
                    (F.col("max") - F.col("min")).alias("range"), "skewness", "kurtosis",
                    cv.alias("cv"), "iqr_outliers", "z2_outliers"))


DISTRIBUTION_STATS_SQL = (
    f"WITH m AS (SELECT target, count(*) AS n, avg(y) AS mean, median(y) AS median, "
    "stddev_samp(y) AS std, min(y) AS min, max(y) AS max, max(y) - min(y) AS range, "
    "CASE WHEN count(*) < 3 THEN NULL WHEN stddev_pop(y) = 0 THEN 0.0 ELSE skewness(y) END AS skewness, "
    "CASE WHEN count(*) < 4 THEN NULL WHEN stddev_pop(y) = 0 THEN 0.0 ELSE kurtosis(y) END AS kurtosis "
    f"FROM {_SQL_FINITE_TARGETS} GROUP BY target), "
    f"i AS ({IQR_OUTLIERS_SQL}), z AS ({ZSCORE_OUTLIERS_SQL}) "
    "SELECT m.target, m.n, mean, median, std, min, max, range, skewness, kurtosis, "
    "CASE WHEN mean = 0 THEN 'inf'::DOUBLE ELSE std / mean END AS cv, "
    "i.mild + i.extreme AS iqr_outliers, z.over2 AS z2_outliers "
    "FROM m JOIN i ON m.target = i.target JOIN z ON m.target = z.target")


def distribution_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets flagged as strongly skewed, heavy-tailed or highly variable."""
    d = distribution_stats(spark, data_dir)
    return d.select("target",
                    F.coalesce(F.abs("skewness") > 2, F.lit(False)).alias("high_skew"),
                    F.coalesce(F.abs("kurtosis") > 7, F.lit(False)).alias("heavy_tail"),
                    F.coalesce(F.col("cv") > 2, F.lit(False)).alias("high_cv"))


DISTRIBUTION_FLAGS_SQL = (
    "SELECT target, coalesce(abs(skewness) > 2, false) AS high_skew, "
    "coalesce(abs(kurtosis) > 7, false) AS heavy_tail, coalesce(cv > 2, false) AS high_cv "
    f"FROM ({DISTRIBUTION_STATS_SQL})")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric descriptor column."""
    desc = tables.descriptors(spark, data_dir)
    cols = numeric_columns(desc.schema)
    long = _scaled_long(desc, cols)
    s = F.col("scale")
    agg = long.groupBy("column").agg(
        F.count("y").alias("count"), (F.avg("y") * F.first(s)).alias("mean"),
        (F.stddev_samp("y") * F.first(s)).alias("std"), F.min("y").alias("min"),
        F.max("y").alias("max"), F.first(s).alias("scale"))
    quartiles = exact_quantiles(long, "column", "y", [0.25, 0.5, 0.75]).select("column", "qs")
    agg = agg.join(F.broadcast(quartiles), "column", "left")
    present = agg.select(
        "column", F.col("count").cast("bigint"), "mean", "std", (F.col("min") * s).alias("min"),
        (F.col("qs")[0] * s).alias("q25"), (F.col("qs")[1] * s).alias("q50"),
        (F.col("qs")[2] * s).alias("q75"), (F.col("max") * s).alias("max"))
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(present, "column", "left").fillna(0, subset=["count"])


def _sql_long(table: str, cols: list[str]) -> str:
    return "(" + " UNION ALL ".join(
        f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS y FROM {table} WHERE {sql_finite(c)}"
        for c in cols) + ")"


def _sql_scaled_long(table: str, cols: list[str]) -> str:
    union = _sql_long(table, cols)
    return (f"(SELECT l.col, l.y / m.sc AS y, m.sc FROM {union} l JOIN "
            f"(SELECT col, coalesce(nullif(max(abs(y)), 0), 1.0) AS sc FROM {union} GROUP BY col) m "
            "ON l.col = m.col)")


DESCRIBE_COLUMNS_SQL = (
    "SELECT col AS \"column\", count(*) AS count, avg(y) * any_value(sc) AS mean, "
    "stddev_samp(y) * any_value(sc) AS std, min(y) * any_value(sc) AS min, "
    "quantile_cont(y, 0.25) * any_value(sc) AS q25, quantile_cont(y, 0.5) * any_value(sc) AS q50, "
    "quantile_cont(y, 0.75) * any_value(sc) AS q75, max(y) * any_value(sc) AS max "
    f"FROM {_sql_scaled_long('supplied_descriptors', DESC_NUMERICS)} GROUP BY col")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR and z-score outlier counts, percents and flags per non-empty descriptor column."""
    desc = tables.descriptors(spark, data_dir)
    cols = numeric_columns(desc.schema)
    rows = desc.count()
    # Fences compare the values as they are: a scaled value can round across the fence that it lies on.
    iqr = stats.iqr_outlier_counts(finite_long(desc, cols, name_col="column"), "column", "y")
    z = stats.zscore_counts(_scaled_long(desc, cols), "column", "y").select("column", "over2", "over3")
    j = iqr.join(z, "column")
    total = F.col("n")
    bad = F.col("mild") + F.col("extreme")
    return j.select(
        "column", total.alias("total_points"), F.col("mild").cast("bigint").alias("iqr_mild_outliers"),
        F.col("extreme").cast("bigint").alias("iqr_extreme_outliers"),
        (100.0 * bad / total).alias("iqr_outlier_pct"),
        F.col("over2").cast("bigint").alias("zscore_2std_outliers"),
        F.col("over3").cast("bigint").alias("zscore_3std_outliers"),
        (100.0 * F.col("over2") / total).alias("zscore_outlier_pct"),
        (bad > 0.05 * total).alias("flag_iqr"), (F.col("extreme") > 0.05 * rows).alias("flag_extreme"))


_SL = _sql_scaled_long("supplied_descriptors", DESC_NUMERICS)
OUTLIER_REPORT_SQL = (
    f"WITH i AS ({_sql_iqr(_sql_long('supplied_descriptors', DESC_NUMERICS), 'col')}), z AS ({_sql_z(_SL, 'col')}) "
    "SELECT i.g AS \"column\", i.n AS total_points, i.mild AS iqr_mild_outliers, "
    "i.extreme AS iqr_extreme_outliers, 100.0 * (i.mild + i.extreme) / i.n AS iqr_outlier_pct, "
    "z.over2 AS zscore_2std_outliers, z.over3 AS zscore_3std_outliers, "
    "100.0 * z.over2 / i.n AS zscore_outlier_pct, (i.mild + i.extreme) > 0.05 * i.n AS flag_iqr, "
    "i.extreme > 0.05 * (SELECT count(*) FROM supplied_descriptors) AS flag_extreme "
    "FROM i JOIN z ON i.g = z.g")


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: quartiles, whiskers at the furthest values within 1.5 IQR, and points beyond."""
    long = _finite_targets(tables.train(spark, data_dir))
    q = exact_quantiles(long, "target", "y", [0.25, 0.5, 0.75])
    q = q.select("target", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"lo": F.col("q1") - 1.5 * iqr, "hi": F.col("q3") + 1.5 * iqr})
    inside = (F.col("y") >= F.col("lo")) & (F.col("y") <= F.col("hi"))
    w = long.join(F.broadcast(q), "target").groupBy("target").agg(
        F.min(F.when(inside, F.col("y"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("y"))).alias("upper_whisker"),
        F.count_if(~inside).alias("n_beyond"))
    return q.join(w, "target").select("target", "q1", "median", "q3", "lower_whisker",
                                      "upper_whisker", F.col("n_beyond").cast("bigint"))


BOX_SUMMARY_SQL = (
    "WITH q AS (SELECT target AS g, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, "
    f"quantile_cont(y, 0.75) AS q3 FROM {_SQL_FINITE_TARGETS} GROUP BY target) "
    "SELECT g AS target, q1, median, q3, "
    "min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1)) AS lower_whisker, "
    "max(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
    "count(*) FILTER (WHERE NOT (y >= q1 - 1.5 * (q3 - q1) AND y <= q3 + 1.5 * (q3 - q1))) AS n_beyond "
    f"FROM {_SQL_FINITE_TARGETS} s JOIN q ON s.target = q.g GROUP BY g, q1, median, q3")


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: sorted finite values against standard normal quantiles.

    Positions come from a distributed global sort (range partitioning, not a
    single-task window), so a target with billions of labels is still split
    across tasks. Plotting positions are Filliben's; the quantile is a
    built-in expression. The least-squares line of value on quantile is one
    aggregate per target, joined back as a five-row broadcast.
    """
    long = _finite_targets(tables.train(spark, data_dir))
    numbered = global_row_number(long, [_target_position(), F.col("y")], out="_rn")
    first = numbered.groupBy("target").agg(F.min("_rn").alias("_first"),
                                            F.count(F.lit(1)).alias("_n"))
    pts = numbered.join(F.broadcast(first), "target").select(
        "target", (F.col("_rn") - F.col("_first") + 1).alias("i"), F.col("y").alias("ordered"),
        F.col("_n").cast("double").alias("_n"))
    i, n = F.col("i"), F.col("_n")
    top = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = F.when(i == n, top).when(i == 1, F.lit(1.0) - top).otherwise((i - 0.3175) / (n + 0.365))
    pts = pts.withColumn("theoretical", normal_quantile(m)).drop("_n")
    pts = materialize(pts, "normal_qq")
    line = pts.groupBy("target").agg(F.regr_slope("ordered", "theoretical").alias("slope"),
                                     F.regr_intercept("ordered", "theoretical").alias("intercept"))
    return pts.join(F.broadcast(line), "target").select(
        "target", F.col("i").cast("bigint"), "ordered", "theoretical", "slope", "intercept")


_QQ_M = ("CASE WHEN i = n THEN pow(0.5, 1.0 / n) WHEN i = 1 THEN 1.0 - pow(0.5, 1.0 / n) "
         "ELSE (i - 0.3175) / (n + 0.365) END")
NORMAL_QQ_SQL = (
    "WITH o AS (SELECT target, row_number() OVER (PARTITION BY target ORDER BY y) AS i, y AS ordered, "
    f"CAST(count(*) OVER (PARTITION BY target) AS DOUBLE) AS n FROM {_SQL_FINITE_TARGETS}), "
    f"t AS (SELECT target, i, ordered, {sql_normal_quantile(_QQ_M)} AS theoretical FROM o) "
    "SELECT target, i, ordered, theoretical, regr_slope(ordered, theoretical) OVER (PARTITION BY target) "
    "AS slope, regr_intercept(ordered, theoretical) OVER (PARTITION BY target) AS intercept FROM t")


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Per target: equal-width bins of x, or of ln(x) when every value is positive."""
    long = _finite_targets(tables.train(spark, data_dir))
    pos = long.groupBy("target").agg(F.bool_and(F.col("y") > 0).alias("all_pos"))
    v = long.join(F.broadcast(pos), "target").select(
        "target", "all_pos", F.when(F.col("all_pos"), F.ln("y")).otherwise(F.col("y")).alias("v"))
    h = stats.equal_width_bins(v, "target", "v", bins)
    h = h.join(F.broadcast(pos), "target")
    w = Window.partitionBy("target").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return h.select("target", F.when(F.col("all_pos"), "log").otherwise("linear").alias("scale"),
                    "bin", "lo", "hi", "n",
                    F.try_divide(F.col("n").cast("double"), F.col("total") * F.col("width"))
                    .alias("density"),
                    F.sum("n").over(w).cast("bigint").alias("cum_n"))


def _sql_hist(src: str, group: str, value: str, bins: int) -> str:
    """DuckDB text of an equal-width histogram, empty bins included."""
    return (
        f"WITH r AS (SELECT {group} AS g, min({value}) AS vmin, max({value}) AS vmax, count(*) AS total, "
        f"CASE WHEN max({value}) > min({value}) THEN {bins} ELSE 1 END AS nb FROM {src} GROUP BY {group}), "
        "r2 AS (SELECT *, (vmax - vmin) / nb AS width FROM r), "
        f"c AS (SELECT r2.g, CASE WHEN width > 0 THEN least(floor((s.{value} - vmin) / width), nb - 1) "
        f"ELSE 0 END AS bin, count(*) AS n FROM {src} s JOIN r2 ON s.{group} = r2.g GROUP BY 1, 2), "
        "grid AS (SELECT r2.*, unnest(range(nb)) AS bin FROM r2) "
        "SELECT grid.g, CAST(grid.bin AS INTEGER) AS bin, vmin + grid.bin * width AS lo, "
        "CASE WHEN grid.bin = nb - 1 THEN vmax ELSE vmin + (grid.bin + 1) * width END AS hi, "
        "coalesce(c.n, 0) AS n, width, total FROM grid LEFT JOIN c ON grid.g = c.g AND grid.bin = c.bin")


HISTOGRAM_SQL = (
    f"WITH p AS (SELECT target, bool_and(y > 0) AS all_pos FROM {_SQL_FINITE_TARGETS} GROUP BY target), "
    f"v AS (SELECT s.target, CASE WHEN all_pos THEN ln(y) ELSE y END AS v FROM {_SQL_FINITE_TARGETS} s "
    "JOIN p ON s.target = p.target), "
    f"h AS ({_sql_hist('v', 'target', 'v', 30)}) "
    "SELECT h.g AS target, CASE WHEN all_pos THEN 'log' ELSE 'linear' END AS scale, bin, lo, hi, n, "
    "CASE WHEN total * width = 0 THEN NULL ELSE n / (total * width) END AS density, "
    "CAST(sum(n) OVER (PARTITION BY h.g ORDER BY bin) AS BIGINT) AS cum_n FROM h JOIN p ON h.g = p.target")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every distinct non-null aromatic ring count, in value order."""
    desc = tables.descriptors(spark, data_dir)
    return (desc.where(F.col("NumAromaticRings").isNotNull())
            .groupBy(F.col("NumAromaticRings").cast("bigint").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("value"))


VALUE_COUNTS_SQL = ("SELECT NumAromaticRings AS value, count(*) AS n FROM supplied_descriptors "
                    "WHERE NumAromaticRings IS NOT NULL GROUP BY 1 ORDER BY 1")


def diversity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of MolWt, LogP, TPSA (30 bins) and HeavyAtomCount (20 bins), and
    the frequency of each aromatic ring count (bin = position of the value)."""
    desc = tables.descriptors(spark, data_dir)
    parts = []
    for cols, nb in ((["MolWt", "LogP", "TPSA"], 30), (["HeavyAtomCount"], 20)):
        long = finite_long(desc, cols, name_col="variable", value_col="v")
        parts.append(stats.equal_width_bins(long, "variable", "v", nb)
                     .select("variable", "bin", "lo", "hi", "n"))
    ring = finite_long(desc, ["NumAromaticRings"], name_col="variable", value_col="v")
    rc = ring.groupBy("variable", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("variable").orderBy("v")
    parts.append(rc.select("variable", (F.row_number().over(w) - 1).cast("int").alias("bin"),
                           F.col("v").alias("lo"), F.col("v").alias("hi"), F.col("n").cast("bigint")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _sql_desc_long(cols):
    return "(" + " UNION ALL ".join(
        f"SELECT '{c}' AS variable, CAST({c} AS DOUBLE) AS v FROM supplied_descriptors "
        f"WHERE {sql_finite(c)}" for c in cols) + ")"


DIVERSITY_PROFILE_SQL = (
    f"SELECT g AS variable, bin, lo, hi, n FROM ({_sql_hist(_sql_desc_long(['MolWt', 'LogP', 'TPSA']), 'variable', 'v', 30)}) "
    f"UNION ALL SELECT g AS variable, bin, lo, hi, n FROM ({_sql_hist(_sql_desc_long(['HeavyAtomCount']), 'variable', 'v', 20)}) "
    "UNION ALL SELECT variable, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS bin, v AS lo, v AS hi, n "
    f"FROM (SELECT variable, v, count(*) AS n FROM {_sql_desc_long(['NumAromaticRings'])} GROUP BY 1, 2)")


def approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles (1, 25, 50, 75, 99 percent) of every numeric descriptor.

    ``percentile_approx`` keeps a bounded sketch per column, so memory does
    not grow with the rows; each value is a data value whose rank is within
    n / accuracy of the exact rank.
    """
    desc = tables.descriptors(spark, data_dir)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    long = finite_long(desc, numeric_columns(desc.schema), name_col="column")
    agg = long.groupBy("column").agg(F.percentile_approx("y", probs, accuracy).alias("v"))
    return agg.select("column", F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select("column", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))


def approx_distinct_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed structure strings per table, counted exactly.

    Repeats collapse before the exchange, so a frequent structure costs no more than a rare one.
    """
    keys = [tables.read_table(spark, data_dir, name).select(F.lit(name).alias("table_name"), trim_ws(c).alias("s"))
            for name, c in [("polymer_train", "SMILES"), ("polymer_test", "SMILES"),
                            ("extra_labels", "smiles"), ("supplied_descriptors", "smiles")]]
    return reduce(DataFrame.unionByName, keys).groupBy("table_name").agg(F.count_distinct("s").alias("n_distinct"))


def structure_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct trimmed structure and target: rows, finite labels and their spread.

    A plain grouped aggregate: the partial step runs before the exchange, so a
    structure that holds a tenth of all rows costs one buffer per partition.
    """
    tr = tables.train(spark, data_dir)
    keyed = tr.select(structure_key("SMILES").alias("smiles"), *TARGETS).where(
        F.col("smiles").isNotNull())
    long = to_long(keyed, ["smiles"], TARGETS)
    y = F.when(is_finite("y"), F.col("y"))
    agg = long.groupBy("smiles", "target").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(y).alias("n_labels"), F.avg(y).alias("mean"),
        F.min(y).alias("min"), F.max(y).alias("max"), F.stddev_pop(y).alias("std"))
    return agg.where(F.col("n_labels") > 0)


STRUCTURE_LABEL_SUMMARY_SQL = (
    "SELECT s AS smiles, target, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(isfinite(y), false)) AS n_labels, "
    "avg(y) FILTER (WHERE coalesce(isfinite(y), false)) AS mean, min(y) FILTER (WHERE coalesce(isfinite(y), false)) AS min, "
    "max(y) FILTER (WHERE coalesce(isfinite(y), false)) AS max, "
    "stddev_pop(y) FILTER (WHERE coalesce(isfinite(y), false)) AS std FROM ("
    + sql_targets_long(extra=SQL_TRIM.format(c="SMILES") + " AS s") +
    ") WHERE s IS NOT NULL AND s <> '' GROUP BY s, target "
    "HAVING count(*) FILTER (WHERE coalesce(isfinite(y), false)) > 0")
