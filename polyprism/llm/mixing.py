"""Mixing sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of equally many rows. Its weight gives every
block a window: the slot from which it may go and the slot by which it must. Of
the blocks that may go, the one with the earliest deadline takes the slot. At any
slot, every source that has not run out is then less than one block away from its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyprism.session import materialize

BLOCK_ROWS = 64
TEMPER = 0.7  # power that turns a source's size into its default weight
PARTS = 4096  # by hash, in which the rows of a source are numbered side by side
SLICE = 1_000_000  # blocks of the timetable held in memory at a time


def tempered_weights(sizes: DataFrame, power: float = TEMPER) -> DataFrame:
    """``source`` and ``weight`` from ``source`` and ``rows``: a power of its rows, which lifts small sources."""
    return sizes.select("source", F.pow("rows", F.lit(power)).alias("weight"))


def turns(blocks: Sequence[int], weights: Sequence[float]) -> Iterator[tuple[int, int, int, int, int]]:
    """Place of the source, block, release, deadline and slot of every block, in the order of slots.

    Source ``i`` has ``blocks[i]`` blocks. Windows are exact fractions, as rounded ones drift from the weights.
    """
    total = sum(map(Fraction, weights))
    gaps = [(total / Fraction(w)).as_integer_ratio() for w in weights]  # slots from one block of a source to the next
    waiting, ready, slot = [(0, i, 0) for i, n in enumerate(blocks) if n], [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * gaps[i][0] // gaps[i][1]), i, block, release))
        deadline, i, block, release = heapq.heappop(ready)
        yield i, block, release, deadline, slot
        if block + 1 < blocks[i]:
            heapq.heappush(waiting, ((block + 1) * gaps[i][0] // gaps[i][1], i, block + 1))
        slot += 1


def _timetable(sizes: DataFrame, weights: DataFrame, block_rows: int) -> DataFrame:
    """``_source``, ``block``, ``release``, ``deadline`` and ``slot`` of every block of the sources in ``sizes``."""
    spark, names = sizes.sparkSession, ["_source", "block", "release", "deadline", "slot"]
    weight = {r["source"]: r["weight"] for r in weights.select("source", "weight").collect()}
    known = [(r["_source"], -(-r["rows"] // block_rows), weight.get(r["source"])) for r in sizes.collect()]
    if not all(w is not None and w > 0 for _, _, w in known):
        raise ValueError("every source needs a positive weight")
    table = spark.range(0).select(*[F.col("id").alias(n) for n in names])
    for some in batched(turns([n for _, n, _ in known], [w for _, _, w in known]), SLICE):
        places, *rest = zip(*some)
        columns = [[known[i][0] for i in places], *rest]
        table = table.unionAll(materialize(
            spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], names=names)), "timetable"))
    return table


def schedule(docs: DataFrame, weights: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
             source: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``mix``: a struct of ``block``, ``release``, ``deadline`` and ``slot``, for every row of ``docs``.

    Rows in the order of ``mix.slot`` follow ``weights`` (source, weight), by default the tempered
    sizes of the sources, until a source runs out; after that the others keep their shares among
    themselves. A source's rows are numbered in the order of a hash of id and text, and every
    ``block_rows`` of them make a block; only the last block of a source may have fewer.

    Sources are a list of names that fits in memory. Rows without a source form one of their own.
    Every row stays, and so do all columns; one already named ``mix`` is replaced. Sources without
    a positive weight raise an error.
    """
    order = F.xxhash64(doc_id, text)
    part = F.pmod(order, F.lit(PARTS))
    parts = materialize(docs.groupBy(F.col(source).alias("source"), part.alias("_part")).agg(
        F.count(F.lit(1)).alias("rows")), "parts")
    sizes = materialize(parts.groupBy("source").agg(F.sum("rows").alias("rows")).withColumn(
        "_source", F.monotonically_increasing_id()), "sources")
    timetable = _timetable(sizes, tempered_weights(sizes) if weights is None else weights, block_rows)

    # Each part of a source gets the number of its first row and the blocks that its rows fall into.
    names = F.broadcast(sizes.select(F.col("source").alias("_name"), "_source"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.join(names, F.col("source").eqNullSafe(F.col("_name"))).select(
        "_source", "_part", "rows", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_before"))
    block_of = lambda number: F.floor(number / block_rows)
    first = first.withColumn("block", F.explode(F.sequence(
        block_of(F.col("_before")), block_of(F.col("_before") + F.col("rows") - 1))))
    first = first.join(timetable, ["_source", "block"]).groupBy("_source", "_part", "_before").agg(
        F.array_sort(F.collect_list(F.struct("block", "release", "deadline", "slot"))).alias("_blocks"))

    own = F.row_number().over(Window.partitionBy("_source", "_part").orderBy("_order", doc_id)) - 1
    dealt = (docs.withColumns({"_order": order, "_part": part}).join(names, F.col(source).eqNullSafe(F.col("_name")))
             .withColumn("_own", own).join(first, ["_source", "_part"]))
    at = block_of(F.col("_before") + F.col("_own")) - block_of(F.col("_before"))
    mixed = dealt.withColumn("mix", F.col("_blocks")[at.cast("int")])
    return mixed.select(*[c for c in docs.columns if c != "mix"], "mix")


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """All rows of ``docs``, sorted so that reading them in order follows the target weights."""
    return schedule(docs, weights).orderBy("mix.slot").drop("mix")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block, window and slot of every document in a mix of all sources."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return schedule(docs).select("doc_id", "source", "mix.*")
