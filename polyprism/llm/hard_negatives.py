"""Hard negatives: rows of other labels that score close below an anchor's positives.

Rows are sorted along a Hilbert curve through the dimensions that vary most and
written as Parquet, one block of neighbours after another. Each block has a zone
map: the least and greatest value per dimension, and how many rows it has of each
label. For an anchor, interval arithmetic on a zone map bounds all inner products
with the block. This tells which blocks can hold rows that an anchor's windows
still need, so only the files and blocks with such rows are read and multiplied.

Anchors are taken in packs of bounded size. A pack goes to all tasks, and every
task keeps no more than the wanted number of rows for each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyprism.session import materialize, scratch_path

BLOCK = 1024  # rows
PACK = 4096  # anchors
CURVE_DIMENSIONS, CURVE_BITS = 12, 5

_AT_ONCE = 512  # windows compared with a block at a time
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_EXACT = 1 << 53  # whole numbers below this are exact as doubles


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of each row of ``cells``, whose values have so many bits."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):  # turn and mirror each sub-cube as the curve enters it
        half, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & half) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ turn) >> level & 1)
    return key


@dataclass
class Windows:
    """Searches of a pack of anchors: each wants the best rows with a score from ``low`` to ``high``."""

    vectors: np.ndarray  # one row per anchor
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray  # of each window, as a row number
    low: np.ndarray
    high: np.ndarray
    same: bool  # wants rows of the anchor's label, or of all others
    most: int

    def bounds(self, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each window's anchor can have with a block."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return (up @ lows + down @ highs)[self.anchor], (up @ highs + down @ lows)[self.anchor]

    def eligible(self, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How many rows of a block each window may take, by label; at least, as one may be the anchor."""
        own = ((self.labels[:, None] == labels) * counts).sum(1)
        return (own - 1 if self.same else counts.sum() - own)[self.anchor]

    def needed(self, zone: dict) -> np.ndarray:
        """Which windows have to look into a block."""
        least, greatest = self.bounds(zone["lows"], zone["highs"])
        return (greatest >= self.low) & (least <= self.high) & (self.eligible(zone["labels"], zone["counts"]) >= (
            0 if self.same else 1))


def _zone(row: dict, length: int) -> dict | None:
    """A zone map as arrays, or None for a block of vectors of another length."""
    if len(row["lows"]) != length:
        return None
    return {k: np.array(row[k], np.int64) for k in ("lows", "highs", "labels", "counts")}


def _best(window: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best rows of each window: highest score, then smallest id."""
    order = np.lexsort((row, -score, window))
    window, score, row = window[order], score[order], row[order]
    begins = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]])) if len(window) else window
    keep = np.arange(len(window)) - np.repeat(begins, np.diff(begins, append=len(window))) < most
    return window[keep], score[keep], row[keep]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    reach = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if reach >= _MOST:
        raise OverflowError("inner products pass 64 bits")
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if reach < _EXACT else a @ b.T


def _write_blocks(rows: DataFrame) -> DataFrame:
    """Sort ``id``, ``label``, ``vector`` along the curve and write them as blocks with zone maps."""
    spread = (rows.select(F.size("vector").alias("length"), F.posexplode("vector").alias("dim", "x"))
              .groupBy("length", "dim").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"))
              .withColumn("place", F.row_number().over(Window.partitionBy("length").orderBy(F.desc("deviation"), "dim")))
              .where(F.col("place") <= CURVE_DIMENSIONS).orderBy("length", "place").toPandas())
    axes = {n: g[["dim", "mean", "deviation"]].to_numpy() for n, g in spread.groupby("length")}

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), np.int64)
        lengths = vectors.map(len).to_numpy(int)
        for n in np.unique(lengths[lengths > 0]):
            at = np.flatnonzero(lengths == n)
            dim, mean, deviation = axes[n].T
            x = (np.stack(vectors.iloc[at])[:, dim.astype(int)] - mean) / np.maximum(deviation, 1e-300)
            half = 1 << CURVE_BITS - 1
            out[at] = hilbert_key(np.clip(x * half / 2 + half, 0, 2 * half - 1).astype(np.int64), CURVE_BITS)
        return pd.Series(out)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            frame = batch.to_pandas()
            for _, alike in frame.groupby(frame["vector"].map(len), sort=False):
                for i in range(0, len(alike), BLOCK):
                    block = alike.iloc[i:i + BLOCK].sort_values("id")
                    vectors = np.stack(block["vector"]).astype(np.int64)
                    labels, counts = np.unique(block["label"].to_numpy(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "lows": vectors.min(0), "highs": vectors.max(0), "labels": labels, "counts": counts,
                        "ids": block["id"].to_numpy("<i8").tobytes(), "own": block["label"].to_numpy("<i8").tobytes(),
                        "vectors": vectors.astype("<i8").tobytes()}], schema=pa.schema(
                            [("part", pa.int32()), *((c, pa.list_(pa.int64())) for c in ("lows", "highs", "labels", "counts")),
                             *((c, pa.binary()) for c in ("ids", "own", "vectors"))]))

    blocks = (rows.withColumn("length", F.size("vector")).where("length > 0").withColumn("place", place("vector"))
              .repartitionByRange("length", "place", "id").sortWithinPartitions("length", "place", "id")
              .select("id", "label", "vector")
              .mapInArrow(pack, "part int, lows array<long>, highs array<long>, labels array<long>, counts array<long>, "
                                "ids binary, own binary, vectors binary"))
    path = scratch_path(rows.sparkSession, "hilbert-blocks")
    blocks.write.partitionBy("part").parquet(path)
    return rows.sparkSession.read.schema(blocks.schema).parquet(path)


def _search(blocks: DataFrame, windows: Windows) -> DataFrame:
    """The best rows of every window: ``window`` (its number), ``score``, ``row`` and ``rank`` from 1."""
    spark, length = blocks.sparkSession, windows.vectors.shape[1]
    zones = blocks.select("part", "lows", "highs", "labels", "counts")
    shared = spark.sparkContext.broadcast(windows)

    def witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block all of whose rows lie in a window, and with enough of them, proves a least score."""
        w = shared.value
        floor = w.low.copy()
        for batch in batches:
            for row in batch.to_pylist():
                if zone := _zone(row, length):
                    least, greatest = w.bounds(zone["lows"], zone["highs"])
                    proof = (least >= floor) & (greatest <= w.high) & (w.eligible(zone["labels"], zone["counts"]) >= w.most)
                    floor[proof] = least[proof]
        raised = np.flatnonzero(floor > w.low)
        yield pa.RecordBatch.from_pydict({"window": raised, "least": floor[raised]})

    raised = zones.mapInArrow(witnesses, "window long, least long").groupBy("window").agg(F.max("least").alias("least")).toPandas()
    low = windows.low.copy()
    low[raised["window"].to_numpy(int)] = raised["least"].to_numpy(np.int64)
    wanted = spark.sparkContext.broadcast(replace(windows, low=low))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {row["part"] for batch in batches for row in batch.to_pylist()
                 if (zone := _zone(row, length)) and wanted.value.needed(zone).any()}
        yield pa.RecordBatch.from_pydict({"part": pa.array(sorted(found), pa.int32())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = wanted.value
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            for row in batch.to_pylist():
                if not (zone := _zone(row, length)):
                    continue
                ids, own = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["own"], "<i8")
                vectors, looking = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1), np.flatnonzero(w.needed(zone))
                for i in range(0, len(looking), _AT_ONCE):
                    some = looking[i:i + _AT_ONCE]
                    anchor = w.anchor[some]
                    score = _products(w.vectors[anchor], vectors)
                    fits = ((w.labels[anchor, None] == own) == w.same) & (w.ids[anchor, None] != ids)
                    fits &= (score >= w.low[some, None]) & (score <= w.high[some, None])
                    if len(ids) > w.most:  # leave out what this block alone outdoes
                        fits &= score >= np.partition(np.where(fits, score, _LEAST), -w.most, 1)[:, -w.most, None]
                    at, of = np.nonzero(fits)
                    new = some[at], score[at, of], ids[of]
                    best = _best(*(np.concatenate(pair) for pair in zip(best, new)), w.most)
        yield pa.RecordBatch.from_pydict(dict(zip(("window", "score", "row"), best)))

    files = [r.part for r in zones.mapInArrow(parts, "part int").distinct().collect()]
    order = Window.partitionBy("window").orderBy(F.desc("score"), "row")
    return (blocks.where(F.col("part").isin(files)).mapInArrow(compare, "window long, score long, row long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= windows.most))


def _packs(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, in packs of one vector length."""
    waiting = {}
    for row in anchors.toLocalIterator():
        pack = waiting.setdefault(len(row.vector), [])
        pack.append(row)
        if len(pack) == PACK:
            yield tuple(np.array(c, np.int64) for c in zip(*waiting.pop(len(row.vector))))
    for pack in waiting.values():
        yield tuple(np.array(c, np.int64) for c in zip(*pack))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a window below the positive.

    ``rows`` has ``id`` (distinct), ``label`` and ``vector`` (array of long), and ``anchors`` tells which rows
    are anchors. Scores are inner products; equal ones are taken by smaller id. An anchor's positives are its
    best ``positives`` other rows of the same label. A negative's score is ``low`` to ``high`` per cent of the
    positive's. Rows with a null in any of the three, or an empty vector, take no part, and vectors of different
    lengths are not compared. Other columns of ``rows`` play no part. Scores past 64 bits are an error.
    """
    spark = rows.sparkSession
    whole = rows.select("id", F.col("label").cast("long"), "vector", anchors.alias("asks")).where(
        "id is not null and label is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    whole = materialize(whole, "candidates")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = None
    for ids, labels, vectors in _packs(whole.where("asks").select("id", "label", "vector")):
        blocks = blocks or _write_blocks(whole)
        every = np.arange(len(ids))
        near = Windows(vectors, ids, labels, every, np.full(len(ids), _LEAST), np.full(len(ids), _MOST), True, positives)
        found = _search(blocks, near).toPandas().sort_values(["window", "rank"])
        anchor, score = found["window"].to_numpy(int), found["score"].to_numpy(np.int64)
        if not len(found):
            continue
        below = replace(near, anchor=anchor, low=-(-low * score // 100), high=high * score // 100, same=False, most=negatives)
        pairs = spark.createDataFrame(pd.DataFrame({
            "window": np.arange(len(found)), "anchor_id": ids[anchor], "positive_id": found["row"].to_numpy(),
            "positive_score": score}))
        (_search(blocks, below).join(F.broadcast(pairs), "window")
         .select("anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector of the embeddings table, in steps of 1/256.

    A seventh of the rows gets the next label, so that labels and directions disagree now and then.
    """
    x = F.col("embedding").cast("array<double>")
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))).select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)
