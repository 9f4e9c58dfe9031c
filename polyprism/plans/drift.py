"""How far the structures to score differ from those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.strings import FULL_FEATURE_NAMES, full_features
from ..sources import tables
from .features import STRING_FEATURES_SQL


def distribution_distance(counts: DataFrame, by: str, value: str, first: str, second: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance and both means, from how often each value occurs on either side.

    ``counts`` has one row per group and value. The distance is null if a side is empty.
    """
    up_to = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    sides = {"first": first, "second": second}
    shares = counts.withColumns({s: F.sum(c).over(up_to) for s, c in sides.items()})
    whole = counts.groupBy(by).agg(*[F.sum(c).alias(f"all_{s}") for s, c in sides.items()],
                                   *[F.try_divide(F.sum(F.col(value) * F.col(c)), F.sum(c)).alias(f"mean_{s}") for s, c in sides.items()])
    gap = F.abs(F.try_divide(F.col("first"), F.col("all_first")) - F.try_divide(F.col("second"), F.col("all_second")))
    return shares.join(F.broadcast(whole), by).groupBy(by, "mean_first", "mean_second").agg(F.max(gap).alias("ks"))


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per string feature: its mean in both tables, and the distance between its distributions.

    Features are computed once per distinct string; a string that fills much of a table is one row by then.
    """
    sides = [tables.train(spark, data_dir).select("SMILES", F.lit(1).alias("train"), F.lit(0).alias("test")),
             tables.test(spark, data_dir).select("SMILES", F.lit(0).alias("train"), F.lit(1).alias("test"))]
    strings = sides[0].unionByName(sides[1]).groupBy(F.coalesce("SMILES", F.lit("")).alias("SMILES")).agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))
    wide = strings.select("train", "test", *full_features("SMILES"))
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
                                 for n in FULL_FEATURE_NAMES])).alias("f")
    counts = wide.select("train", "test", values).groupBy("f.feature", "f.value").agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))
    return distribution_distance(counts, "feature", "value", "train", "test").select(
        "feature", F.col("mean_first").alias("mean_train"), F.col("mean_second").alias("mean_test"), "ks")


_CAST = ", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in FULL_FEATURE_NAMES)
SCORING_DRIFT_SQL = f"""
WITH a AS (UNPIVOT (SELECT {_CAST} FROM ({STRING_FEATURES_SQL.replace('polymer_test', 'polymer_train')}))
           ON {', '.join(FULL_FEATURE_NAMES)} INTO NAME feature VALUE v),
     b AS (UNPIVOT (SELECT {_CAST} FROM ({STRING_FEATURES_SQL})) ON {', '.join(FULL_FEATURE_NAMES)} INTO NAME feature VALUE v),
     c AS (SELECT feature, v, sum(x) AS x, sum(y) AS y FROM (SELECT feature, v, 1 AS x, 0 AS y FROM a UNION ALL
           SELECT feature, v, 0, 1 FROM b) GROUP BY feature, v),
     d AS (SELECT feature, sum(x) OVER w / sum(x) OVER (PARTITION BY feature) AS px,
                  sum(y) OVER w / sum(y) OVER (PARTITION BY feature) AS py FROM c
           WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT d.feature, (SELECT avg(v) FROM a WHERE a.feature = d.feature) AS mean_train,
       (SELECT avg(v) FROM b WHERE b.feature = d.feature) AS mean_test, max(abs(px - py)) AS ks
FROM d GROUP BY d.feature"""
