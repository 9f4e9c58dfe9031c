"""Train-and-score jobs. The mean job lives here; model-based jobs build on
``polyprism.plans.models``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import TARGETS
from ..functions.columns import is_finite
from ..sources import sinks, tables


def target_means(tr: DataFrame, min_count: int = 5) -> dict[str, float]:
    """Mean of each target's finite values, or 0.0 when it has fewer than ``min_count``.

    One aggregate over the training table; the result is five numbers.
    """
    aggs = []
    for t in TARGETS:
        aggs += [F.count_if(is_finite(t)).alias(f"{t}__n"),
                 F.avg(F.when(is_finite(t), F.col(t))).alias(f"{t}__m")]
    row = tr.agg(*aggs).first()
    return {t: (float(row[f"{t}__m"]) if row[f"{t}__n"] >= min_count else 0.0) for t in TARGETS}


def train_predict_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every target of every scoring row as its training mean and write the submission.

    The constants are attached as literals in one projection over the scoring
    table, so scoring needs no join or shuffle. Returns the submission as
    read back from the written CSV.
    """
    tr, te = tables.train(spark, data_dir), tables.test(spark, data_dir)
    means = target_means(tr)
    wide = te.select("id", *[F.lit(means[t]).cast("double").alias(t) for t in TARGETS])
    path = sinks.write_submission(wide, spark, "submission")
    return sinks.read_submission(spark, path)


TRAIN_PREDICT_MEAN_SQL = (
    "WITH m AS (SELECT " + ", ".join(
        f"CASE WHEN count(*) FILTER (WHERE coalesce(isfinite({t}), false)) < 5 THEN 0.0 "
        f"ELSE avg({t}) FILTER (WHERE coalesce(isfinite({t}), false)) END AS {t}" for t in TARGETS) +
    " FROM polymer_train) SELECT t.id, " + ", ".join(f"m.{t}" for t in TARGETS) +
    " FROM polymer_test t, m")
