"""Connected components of a link table of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyprism.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
                        .alias("e")).select("e.*")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Every round each node merges into the best connected of its neighbours and
    itself, ties going by a fresh hash, and links between merged nodes go on to
    the next round. Stars vanish in one round and chains shrink by a constant
    share, so rounds grow with the logarithm of the longest chain. Links with a
    null end and links of a node with itself are ignored.
    """
    spans = []
    left = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    while not left.isEmpty():
        ends = _both_ways(left)
        degree = ends.groupBy("node").agg(F.count("other").alias("degree"))
        rank = F.struct(F.col("degree"), F.xxhash64(F.lit(len(spans)), "node").alias("h"), F.col("node").alias("id"))
        ranked = degree.select("node", rank.alias("rank"))
        best = (ends.join(ranked.withColumnRenamed("node", "other"), "other").select("node", "rank")
                .unionByName(ranked).groupBy("node").agg(F.max("rank").alias("best")))
        into = materialize(best.select("node", F.col("best.id").alias("up")), "merged")
        spans.append(into)
        left = materialize(
            left.join(into.select(F.col("node").alias("a"), F.col("up").alias("a2")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("up").alias("b2")), "b")
            .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(),
            "links")
    if not spans:
        return left.select(F.col("a").alias("node"), F.col("a").alias("component"))
    root = spans[0].select("node", F.col("up").alias("at"))
    for into in spans[1:]:
        step = into.select(F.col("node").alias("at"), "up")
        root = root.join(step, "at", "left").select("node", F.coalesce("up", "at").alias("at"))
    root = materialize(root, "roots")
    smallest = root.groupBy("at").agg(F.min("node").alias("component"))
    return root.join(smallest, "at").select("node", "component")
