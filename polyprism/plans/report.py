"""The profile report of the training table as long rows (section, item, metric, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import TARGETS
from ..operators.correlation import ordered_pairs, pearson_pairs
from ..session import scratch_path
from ..sources import tables
from . import molecules, profiling


def _rows(section, item, values: dict):
    return [(section, item, k, None if v is None else float(v)) for k, v in values.items()]


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview, per-target statistics, structure validity and strong target correlations.

    Each section is one small aggregate job; the report is written both as a
    table and as text lines.
    """
    ov = profiling.table_overview(spark, data_dir).first()
    rows = _rows("overview", "table", {k: ov[k] for k in ["n_rows", "n_columns", "missing_cells", "duplicate_rows"]})
    for r in profiling.distribution_stats(spark, data_dir).collect():
        rows += _rows("target", r["target"], {k: r[k] for k in ["mean", "std", "skewness", "iqr_outliers"]})
    va = molecules.validity_audit(spark, data_dir).first()
    rows += _rows("molecules", "SMILES", {k: va[k] for k in ["total", "valid", "pct_valid"]})
    tr = tables.train(spark, data_dir)
    pr = pearson_pairs(tr, TARGETS, ordered_pairs(TARGETS)).where(F.abs("correlation") > 0.7).collect()
    strengths = sorted((abs(r["correlation"]) for r in pr), reverse=True)
    corr = {"n_high": len(strengths)}
    corr.update({f"top{i + 1}": (strengths[i] if i < len(strengths) else None) for i in range(5)})
    rows += _rows("correlations", "pearson", corr)
    out = spark.createDataFrame(rows, "section string, item string, metric string, value double")
    base = scratch_path(spark, "profile_report")
    out.coalesce(1).write.parquet(f"{base}/table")
    out.select(F.concat_ws("\t", "section", "item", "metric", F.coalesce(F.col("value").cast("string"), F.lit("null"))))\
        .coalesce(1).write.text(f"{base}/text")
    return spark.read.parquet(f"{base}/table")
