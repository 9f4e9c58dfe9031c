"""Jobs that line up, sample, rank, pivot and combine rows by key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import TARGETS
from ..functions.columns import char_length, count_literal, is_finite, structure_key
from ..operators import relational as rel
from ..operators.reshape import pivot_wide
from ..sources import sinks, tables
from .common import SQL_ONE_ROW_ORDER, SQL_TRIM, one_descriptor_row

log = logging.getLogger(__name__)


def top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent trimmed structure strings in the training table."""
    tr = tables.train(spark, data_dir)
    counts = (tr.select(structure_key("SMILES").alias("smiles")).where(F.col("smiles").isNotNull())
              .groupBy("smiles").agg(F.count(F.lit(1)).alias("n")))
    return rel.top_k(counts, "n", k, [F.col("smiles")]).select(
        "smiles", "n", F.col("rank").cast("int"))


TOP_K_SQL = (
    "SELECT smiles, n, CAST(row_number() OVER (ORDER BY n DESC, smiles) AS INTEGER) AS rank FROM ("
    f"SELECT {SQL_TRIM.format(c='SMILES')} AS smiles, count(*) AS n FROM polymer_train "
    f"WHERE {SQL_TRIM.format(c='SMILES')} <> '' GROUP BY 1) ORDER BY n DESC, smiles LIMIT 20")


def first_distinct(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n distinct stored structure strings by ascending id."""
    tr = tables.train(spark, data_dir)
    out = rel.first_distinct(tr, "SMILES", "id", n)
    return out.select(F.col("position").cast("int"), F.col("SMILES").alias("smiles"))


FIRST_DISTINCT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY f, SMILES) AS INTEGER) AS position, SMILES AS smiles "
    "FROM (SELECT SMILES, min(id) AS f FROM polymer_train WHERE SMILES IS NOT NULL GROUP BY 1) "
    "ORDER BY f, SMILES LIMIT 100")


def sample_exact(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(k, rows) whole training rows, uniformly without replacement."""
    return rel.sample_exact(tables.train(spark, data_dir), k, seed)


def _standin_ffv_prediction():
    return F.lit(0.3) + F.lit(0.0002) * char_length("SMILES")


def align_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and a prediction per training row, keeping rows whose label was filtered out.

    Predictions are made only for rows with a finite FFV and then joined back
    on the whole row, so every training row appears once and filtered rows
    get a null prediction.
    """
    tr = tables.train(spark, data_dir)
    preds = tr.where(is_finite("FFV")).withColumn("prediction", _standin_ffv_prediction())
    aligned = rel.align_by_key(tr, preds, tr.columns)
    return aligned.select("id", "FFV", "prediction")


ALIGN_BY_KEY_SQL = (
    "SELECT id, FFV, CASE WHEN coalesce(isfinite(FFV), false) "
    "THEN 0.3 + 0.0002 * coalesce(length(SMILES), 0) END AS prediction FROM polymer_train")


def wide_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot long per-target predictions to one column per target and write the CSV.

    Returns the table as read back from the written file.
    """
    te = tables.test(spark, data_dir)
    length = char_length("SMILES").cast("double")
    long = te.select("id", F.explode(F.array(
        F.struct(F.lit("Tg").alias("target"), length.alias("prediction")),
        F.struct(F.lit("Rg").alias("target"), (5 + length / 10).alias("prediction")))).alias("p")
    ).select("id", "p.target", "p.prediction")
    wide = pivot_wide(long, "id", "target", "prediction", TARGETS, fill=0.0)
    path = sinks.write_submission(wide, spark, "submission")
    return sinks.read_submission(spark, path)


WIDE_SUBMISSION_SQL = (
    "SELECT id, CAST(coalesce(length(SMILES), 0) AS DOUBLE) AS Tg, 0.0 AS FFV, 0.0 AS Tc, "
    "0.0 AS Density, 5 + coalesce(length(SMILES), 0) / 10.0 AS Rg FROM polymer_test")


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one prediction per row to score as a two-column CSV, and return it as read back.

    The predictions are a fixed function of string length. The key is the first column with "id" in its name.
    """
    te = tables.test(spark, data_dir)
    key = next(c for c in te.columns if "id" in c.lower())
    rows = te.select(key, (0.3 + 0.0002 * F.coalesce(char_length("SMILES"), F.lit(0))).alias("prediction"))
    path = sinks.write_predictions(rows, spark, key)
    return spark.read.option("header", True).schema(rows.schema).csv(path)


PREDICTION_SINK_SQL = "SELECT id, 0.3 + 0.0002::DOUBLE * coalesce(length(SMILES), 0) AS prediction FROM polymer_test"


# Named descriptor sets.
DESCRIPTOR_SETS = {
    "eda_basic": ["MolWt", "LogP", "NumHDonors", "NumHAcceptors", "NumRotatableBonds",
                  "NumAromaticRings", "TPSA", "BertzCT", "Ipc", "HeavyAtomCount"],
    "eda_extended": ["MolWt", "LogP", "NumHDonors", "NumHAcceptors", "NumRotatableBonds",
                     "NumAromaticRings", "TPSA", "BertzCT", "Ipc", "HeavyAtomCount",
                     "Chi0v", "Chi1v", "BalabanJ", "Kappa1", "Kappa2"],
    "audit": ["MolWt", "LogP", "NumHDonors", "NumHAcceptors", "NumRotatableBonds",
              "NumAromaticRings", "TPSA", "NumAtoms", "NumBonds"],
}


def attach_descriptors(rows: DataFrame, desc: DataFrame, names: list[str],
                       structure: str = "SMILES") -> tuple[DataFrame, list[str]]:
    """Join a descriptor set onto rows by trimmed structure string.

    Returns the rows with ``status`` ('ok' or 'missing') and the set's
    columns as doubles, and the list of set members the descriptor table
    lacks, which are left out rather than filled with zeros.
    """
    present = [n for n in names if n in desc.columns]
    absent = [n for n in names if n not in desc.columns]
    one = one_descriptor_row(desc).select(
        F.col("smiles").alias("_key"), F.lit(True).alias("_hit"),
        *[F.col(n).cast("double").alias(n) for n in present])
    keyed = rows.withColumn("_key", structure_key(structure))
    joined = keyed.join(one, "_key", "left")
    status = F.when(F.col("_hit"), "ok").otherwise("missing")
    return joined.withColumn("status", status).drop("_key", "_hit"), absent


def descriptor_table(spark: SparkSession, data_dir: str, descriptor_set: str = "eda_basic") -> DataFrame:
    """A named descriptor set on every training row, with a match status."""
    tr, desc = tables.train(spark, data_dir), tables.descriptors(spark, data_dir)
    names = DESCRIPTOR_SETS[descriptor_set]
    out, absent = attach_descriptors(tr, desc, names)
    if absent:
        log.warning("descriptor set %s: not supplied and not computed: %s",
                    descriptor_set, ", ".join(absent))
    return out.select("id", "status", *[n for n in names if n not in absent])


_EDA = DESCRIPTOR_SETS["eda_basic"]
DESCRIPTOR_TABLE_SQL = (
    "WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY smiles ORDER BY " + SQL_ONE_ROW_ORDER + ") AS rn FROM supplied_descriptors) WHERE rn = 1) "
    "SELECT t.id, CASE WHEN d.smiles IS NULL THEN 'missing' ELSE 'ok' END AS status, " + ", ".join(
        f"CAST(d.{c} AS DOUBLE) AS {c}" for c in _EDA) +
    f" FROM polymer_train t LEFT JOIN d ON {SQL_TRIM.format(c='t.SMILES')} = d.smiles")


def budgeted_features(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """Descriptors for a seeded sample of k training rows, cheap defaults for the rest.

    The sampled part is joined to the descriptor table; the rest is a plain
    projection; the two parts are recombined with ``unionByName``, so every
    row keeps its own id.
    """
    tr, desc = tables.train(spark, data_dir), tables.descriptors(spark, data_dir)
    flagged = rel.sample_flag(tr, k, seed)
    cheap = [char_length("SMILES").alias("SMILES_Length"),
             count_literal("SMILES", "*").alias("Star_Count")]
    picked, _ = attach_descriptors(flagged.where("sampled"), desc, ["MolWt", "LogP", "TPSA"])
    fin = {c: F.when(is_finite(c), F.col(c)).otherwise(0.0).alias(c) for c in ["MolWt", "LogP", "TPSA"]}
    a = picked.select("id", F.lit(True).alias("sampled"), *fin.values(), *cheap)
    b = flagged.where(~F.col("sampled")).select(
        "id", F.lit(False).alias("sampled"), *[F.lit(0.0).alias(c) for c in fin], *cheap)
    return a.unionByName(b)


def extra_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trimmed structure found in the training table or the supplement.

    Columns: the structure, where it occurs, its row counts in each source,
    the mean finite supplement target and the mean finite value of each
    training target. Both sides are aggregated by structure before the full
    outer join, so hot structures collapse map-side.
    """
    tr, ex = tables.train(spark, data_dir), tables.extra_labels(spark, data_dir)
    t = (tr.select(structure_key("SMILES").alias("smiles"), *TARGETS).where(F.col("smiles").isNotNull())
         .groupBy("smiles").agg(F.count(F.lit(1)).alias("train_rows"),
                                *[F.avg(F.when(is_finite(c), F.col(c))).alias(c) for c in TARGETS]))
    e = (ex.select(structure_key("smiles").alias("smiles"), "target").where(F.col("smiles").isNotNull())
         .groupBy("smiles").agg(F.count(F.lit(1)).alias("extra_rows"),
                                F.count(F.when(is_finite("target"), 1)).alias("extra_labels"),
                                F.avg(F.when(is_finite("target"), F.col("target"))).alias("extra_target")))
    j = t.join(e, "smiles", "full")
    source = (F.when(F.col("train_rows").isNotNull() & F.col("extra_rows").isNotNull(), "both")
              .when(F.col("train_rows").isNotNull(), "train").otherwise("extra"))
    return j.select("smiles", source.alias("source"),
                    F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    F.coalesce("extra_rows", F.lit(0)).cast("bigint").alias("extra_rows"),
                    F.coalesce("extra_labels", F.lit(0)).cast("bigint").alias("extra_labels"),
                    "extra_target", *TARGETS)


EXTRA_LABEL_MERGE_SQL = (
    f"WITH t AS (SELECT {SQL_TRIM.format(c='SMILES')} AS smiles, count(*) AS train_rows, " + ", ".join(
        f"avg({c}) FILTER (WHERE coalesce(isfinite({c}), false)) AS {c}" for c in TARGETS) +
    " FROM polymer_train WHERE " + SQL_TRIM.format(c='SMILES') + " <> '' GROUP BY 1), "
    f"e AS (SELECT {SQL_TRIM.format(c='smiles')} AS smiles, count(*) AS extra_rows, "
    "count(*) FILTER (WHERE coalesce(isfinite(target), false)) AS extra_labels, "
    "avg(target) FILTER (WHERE coalesce(isfinite(target), false)) AS extra_target FROM extra_labels "
    f"WHERE {SQL_TRIM.format(c='smiles')} <> '' GROUP BY 1) "
    "SELECT coalesce(t.smiles, e.smiles) AS smiles, CASE WHEN t.smiles IS NOT NULL AND e.smiles IS NOT NULL "
    "THEN 'both' WHEN t.smiles IS NOT NULL THEN 'train' ELSE 'extra' END AS source, "
    "coalesce(train_rows, 0) AS train_rows, coalesce(extra_rows, 0) AS extra_rows, "
    "coalesce(extra_labels, 0) AS extra_labels, extra_target, " + ", ".join(TARGETS) +
    " FROM t FULL OUTER JOIN e ON t.smiles = e.smiles")
