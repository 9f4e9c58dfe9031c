"""Cleaning jobs over the descriptor and training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import TARGETS
from ..functions.columns import is_finite, numeric_columns
from ..operators import clean
from ..operators.quantiles import exact_quantiles
from ..operators.reshape import to_long
from ..sources import tables
from .common import (DESC_DOUBLES, DESC_NUMERICS, SQL_TRIM, descriptor_doubles,
                     descriptors_for, sql_finite, sql_targets_long, structures_of)


def fill_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor doubles with null, NaN and infinities replaced by 0.0."""
    desc = tables.descriptors(spark, data_dir)
    cols = descriptor_doubles(desc)
    return clean.fill_nonfinite(desc, cols).select("smiles", *cols)


FILL_NONFINITE_SQL = "SELECT smiles, " + ", ".join(
    f"CASE WHEN {sql_finite(c)} THEN {c} ELSE 0.0 END AS {c}" for c in DESC_DOUBLES
) + " FROM supplied_descriptors"


def cap_infinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor doubles with infinities capped at +-1e6 and missing values set to 0.0."""
    desc = tables.descriptors(spark, data_dir)
    cols = descriptor_doubles(desc)
    return clean.cap_infinite(desc, cols).select("smiles", *cols)


CAP_INFINITE_SQL = "SELECT smiles, " + ", ".join(
    f"CASE WHEN {c} = 'inf'::DOUBLE THEN 1e6 WHEN {c} = '-inf'::DOUBLE THEN -1e6 "
    f"WHEN {sql_finite(c)} THEN {c} ELSE 0.0 END AS {c}" for c in DESC_DOUBLES
) + " FROM supplied_descriptors"


def finite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor rows whose every numeric value is finite."""
    desc = tables.descriptors(spark, data_dir)
    return clean.finite_rows(desc, numeric_columns(desc.schema))


FINITE_ROWS_SQL = "SELECT * FROM supplied_descriptors WHERE " + " AND ".join(
    sql_finite(c) for c in DESC_NUMERICS)


def clip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels bounded to [-1e6, 1e6]; null and NaN kept."""
    tr = tables.train(spark, data_dir)
    return clean.clip_values(tr, TARGETS).select("id", *TARGETS)


CLIP_VALUES_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {t} IS NULL OR isnan({t}) THEN {t} WHEN {t} < -1e6 THEN -1e6 "
    f"WHEN {t} > 1e6 THEN 1e6 ELSE {t} END AS {t}" for t in TARGETS) + " FROM polymer_train"


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill scoring-structure descriptors with medians fitted on training-structure descriptors.

    The fitted values are saved next to the job's other state, so scoring
    runs can reuse them.
    """
    tr, te, desc = (tables.train(spark, data_dir), tables.test(spark, data_dir),
                    tables.descriptors(spark, data_dir))
    cols = descriptor_doubles(desc)
    fit_rows = descriptors_for(desc, structures_of(tr))
    fill = clean.MedianFill.fit(fit_rows, cols)
    fill.save(spark)
    score_rows = descriptors_for(desc, structures_of(te))
    return fill.transform(score_rows).select("smiles", *cols)


MEDIAN_IMPUTE_SQL = (
    "WITH tr AS (SELECT DISTINCT " + SQL_TRIM.format(c="SMILES") + " AS s FROM polymer_train), "
    "te AS (SELECT DISTINCT " + SQL_TRIM.format(c="SMILES") + " AS s FROM polymer_test), "
    "med AS (SELECT " + ", ".join(
        f"coalesce(quantile_cont(CASE WHEN {sql_finite(c)} THEN {c} END, 0.5), 0.0) AS m_{c}"
        for c in DESC_DOUBLES) +
    " FROM supplied_descriptors WHERE smiles IN (SELECT s FROM tr)) "
    "SELECT smiles, " + ", ".join(
        f"CASE WHEN {sql_finite(c)} THEN {c} ELSE m_{c} END AS {c}" for c in DESC_DOUBLES) +
    " FROM supplied_descriptors, med WHERE smiles IN (SELECT s FROM te)")


def label_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form labels with non-finite values replaced by the target's median."""
    tr = tables.train(spark, data_dir)
    long = to_long(tr, ["id"], TARGETS)
    med = exact_quantiles(long.where(is_finite("y")), "target", "y", [0.5]).select(
        "target", F.col("qs")[0].alias("med"))
    # One row per target: a bounded broadcast.
    out = long.join(F.broadcast(med), "target", "left")
    return out.select("id", "target", F.when(is_finite("y"), F.col("y"))
                      .otherwise(F.col("med")).alias("y"))


LABEL_IMPUTE_SQL = (
    f"WITH l AS ({sql_targets_long()}), "
    "m AS (SELECT target, quantile_cont(y, 0.5) FILTER (WHERE isfinite(y)) AS med "
    "FROM l GROUP BY target) "
    "SELECT l.id, l.target, CASE WHEN coalesce(isfinite(l.y), false) THEN l.y ELSE m.med END AS y "
    "FROM l LEFT JOIN m ON l.target = m.target")


def finite_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Bad-cell counts per numeric column of the training and descriptor tables.

    With ``strict`` the job fails when any column holds NaN or infinity.
    """
    tr, desc = tables.train(spark, data_dir), tables.descriptors(spark, data_dir)
    out = clean.finite_audit(tr, "polymer_train", numeric_columns(tr.schema)).unionByName(
        clean.finite_audit(desc, "supplied_descriptors", numeric_columns(desc.schema)))
    if strict:
        clean.assert_all_ok(out)
    return out


def _audit_sql(table, cols):
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE isnan({x})) AS n_nan, "
            f"count(*) FILTER (WHERE {x} = 'inf'::DOUBLE) AS n_posinf, "
            f"count(*) FILTER (WHERE {x} = '-inf'::DOUBLE) AS n_neginf FROM {table}")
    return parts


FINITE_AUDIT_SQL = (
    "SELECT table_name, column_name, n_null, n_nan, n_posinf, n_neginf, "
    "(n_nan + n_posinf + n_neginf) = 0 AS ok FROM (" + " UNION ALL ".join(
        _audit_sql("polymer_train", ["id"] + TARGETS)
        + _audit_sql("supplied_descriptors", DESC_NUMERICS)) + ")")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptor doubles standardized by mean and population deviation of finite values."""
    desc = tables.descriptors(spark, data_dir)
    cols = descriptor_doubles(desc)
    scaler = clean.StandardScale.fit(desc, cols)
    return scaler.transform(desc).select("smiles", *cols)


STANDARD_SCALE_SQL = (
    "WITH mx AS (SELECT " + ", ".join(
        f"coalesce(nullif(max(abs(CASE WHEN {sql_finite(c)} THEN {c} END)), 0), 1.0) AS M_{c}"
        for c in DESC_DOUBLES) + " FROM supplied_descriptors), "
    "s AS (SELECT " + ", ".join(
        f"avg(CASE WHEN {sql_finite(c)} THEN {c} / M_{c} END) * any_value(M_{c}) AS m_{c}, "
        f"stddev_pop(CASE WHEN {sql_finite(c)} THEN {c} / M_{c} END) * any_value(M_{c}) AS s_{c}"
        for c in DESC_DOUBLES) +
    " FROM supplied_descriptors, mx) SELECT smiles, " + ", ".join(
        f"CASE WHEN {sql_finite(c)} THEN ({c} - m_{c}) / "
        f"(CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END) END AS {c}" for c in DESC_DOUBLES) +
    " FROM supplied_descriptors, s")


def prediction_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guard stand-in predictions (the stored Tg and Density) in row and column mode."""
    tr = tables.train(spark, data_dir)
    cols = ["Tg", "Density"]
    preds = tr.select("id", *cols)
    means = preds.agg(*[F.avg(F.when(is_finite(c), F.col(c))).alias(c) for c in cols]).first()
    fallback = {c: float(means[c]) if means[c] is not None else 0.0 for c in cols}
    row = clean.guard_predictions(preds, cols, fallback, "row")
    col = clean.guard_predictions(preds, cols, fallback, "column")
    return (row.select(F.lit("row").alias("mode"), "id", *cols)
            .unionByName(col.select(F.lit("column").alias("mode"), "id", *cols)))


PREDICTION_GUARD_SQL = (
    "WITH f AS (SELECT coalesce(avg(Tg) FILTER (WHERE isfinite(Tg)), 0.0) AS fTg, "
    "coalesce(avg(Density) FILTER (WHERE isfinite(Density)), 0.0) AS fD, "
    "coalesce(bool_or(NOT coalesce(isfinite(Tg), false)), false) AS bTg, "
    "coalesce(bool_or(NOT coalesce(isfinite(Density), false)), false) AS bD FROM polymer_train) "
    "SELECT 'row' AS mode, id, CASE WHEN coalesce(isfinite(Tg), false) THEN Tg ELSE fTg END AS Tg, "
    "CASE WHEN coalesce(isfinite(Density), false) THEN Density ELSE fD END AS Density "
    "FROM polymer_train, f UNION ALL "
    "SELECT 'column' AS mode, id, CASE WHEN bTg THEN fTg ELSE Tg END AS Tg, "
    "CASE WHEN bD THEN fD ELSE Density END AS Density FROM polymer_train, f")
