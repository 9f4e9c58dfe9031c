"""Stable shards for record keys by rendezvous hashing over weighted shards.

Every shard bids for a key with a hash of both, and the best bid wins. A new
shard only takes the keys that it wins; all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyprism.session import materialize

SHARDS = 40
RECORD_BYTES = 16  # what a record takes besides its text


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0. Shares of keys follow the positive weights; equal keys go together.

    A bid is an exponential variable with the shard's weight as its rate, so the
    least one belongs to each shard with a probability in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    even = lambda h: (h.bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    bids = F.transform(F.array(*[F.lit(float(w)) for w in weights]), lambda w, i: F.struct(
        (-F.log(even(F.xxhash64(key.cast("string"), i.cast("int")))) / w).alias("bid"), i.cast("int").alias("shard")))
    return F.array_min(bids)["shard"]


def number_within(rows: DataFrame, group: str, into: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Each task counts its own rows of a group, and the counts of earlier tasks
    are added. The rows are written first, so that both passes see the same.
    """
    rows = materialize(rows.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
                       "numbered")
    counts = rows.groupBy("_task", group).agg(F.count("_row").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_task", group).orderBy("_row")
    return (rows.withColumn("_own", F.row_number().over(own) - 1).join(offsets, ["_task", group])
            .withColumn(into, F.col("_before") + F.col("_own")).drop("_task", "_row", "_own", "_before"))


def shard_records(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, next_weight: float = 1.0,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, place in the shard and shard after one more is added, for every row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 16 more), ``text_crc32``, ``law``, ``shard``,
    ``slot`` (from 0 without gaps in each shard) and ``grown_shard``. A null text has no bytes and
    checksum 0. Rows that repeat an id share a shard. Rows without an id are placed by their text.
    """
    key = F.coalesce(F.col(doc_id).cast("string"), F.concat(F.lit("text "), F.col(text)), F.lit(""))
    placed = docs.select(
        F.col(doc_id).alias(doc_id), (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous(key, weights).alias("shard"),
        rendezvous(key, [*weights, next_weight]).alias("grown_shard"))
    return number_within(placed, "shard", "slot").select(
        doc_id, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal weight, by document id."""
    return shard_records(spark.read.parquet(f"{data_dir}/documents.parquet"))
