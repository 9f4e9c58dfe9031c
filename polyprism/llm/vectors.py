"""Near-duplicate embeddings through a product-quantised inverted index.

A bounded sample fits coarse centroids and, for their residuals, one small code
book per subspace. Every vector is then filed under its nearest centroid with
the codes of its residual and the exact length of what the codes miss. A
vector looks into every list whose cell comes within a margin of it. There a
table of inner products rates all members from their codes, and members that
the missing length leaves possible are compared exactly, in double precision.
Inside the lists looked into, no link is lost. The margin decides how many
neighbours across a border are found; see ``MARGIN``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyprism.llm.graph import components
from polyprism.session import materialize

COSINE = 0.9
SAMPLE_VECTORS = 20_000  # most vectors that centroids and code books are fitted on
MOST_LISTS = 1024
LIST_VECTORS = 500  # aimed at per list while there are fewer lists than that
SUBSPACES = 8
CODES = 64
# How far beyond a cell's border neighbours are looked for, in standard deviations of what a step of
# random direction to a neighbour of the least cosine covers towards the border. The square root of the
# number of directions in which the vectors vary, or more, finds every link, at the cost of looking into
# more lists.
MARGIN = 3.0
BLOCK_VECTORS = 4096  # most vectors on either side of one comparison task, about

_SLACK = 1e-5  # more than single precision can shift a rating


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _k_means(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` centres of the points, from a seeded start."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(7).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        at = _nearest(points, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(at, minlength=len(centres))
        np.add.at(sums, at, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _directions(rows: np.ndarray) -> float:
    """In how many directions rows really vary: their dimensions, if they vary alike in all."""
    spread = np.cov(rows, rowvar=False, bias=True).reshape(rows.shape[1], -1) if len(rows) > 1 else np.zeros((1, 1))
    squares = (spread ** 2).sum()
    return max(1.0, float(np.trace(spread) ** 2 / squares)) if squares else 1.0


class Codec:
    """Coarse centroids and residual code books of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.coarse = _k_means(sample, lists)
        rest = sample - self.coarse[_nearest(sample, self.coarse)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_k_means(rest[:, p], CODES) for p in self.parts]
        self.directions = min(_directions(sample), _directions(rest))
        length = (self.coarse ** 2).sum(1)
        self.apart = np.sqrt(np.maximum(0, length[:, None] + length - 2 * self.coarse @ self.coarse.T))

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List and residual codes of each vector, and the length that they miss."""
        at = _nearest(units, self.coarse)
        rest = units - self.coarse[at]
        codes = np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)], axis=1).astype(np.uint8)
        for m, (p, b) in enumerate(zip(self.parts, self.books)):
            rest[:, p] -= b[codes[:, m]]
        return at, codes, np.linalg.norm(rest, axis=1)

    def probes(self, units: np.ndarray, cosine: float, margin: float = MARGIN) -> np.ndarray:
        """True for each vector and list to look into for vectors of at least that cosine.

        A neighbour lies within ``reach`` of the vector, and in a list's cell
        only if it is no nearer to the vector's own centroid. The distance
        between the vector and the plane between both cells decides.
        """
        reach = np.sqrt(max(0.0, 2 - 2 * cosine)) * min(1.0, margin / np.sqrt(self.directions))
        far = (self.coarse ** 2).sum(1) - 2 * units @ self.coarse.T
        own = np.argmin(far, axis=1)
        return far - far[np.arange(len(own)), own][:, None] <= 2 * reach * self.apart[own] + _SLACK

    def rate(self, units: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of vectors with the coded members of one list, from a table per subspace."""
        out = np.repeat((units @ self.coarse[at]).astype(np.float32)[:, None], len(codes), axis=1)
        for m, (p, b) in enumerate(zip(self.parts, self.books)):
            out += (units[:, p] @ b.T).astype(np.float32)[:, codes[:, m]]
        return out


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column), np.float64)


def _index(vectors: DataFrame, codec: Codec, cosine: float, margin: float) -> DataFrame:
    """List, codes, missing length and lists to probe for every vector."""
    kind = vectors.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            flat = b["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            units = _unit(flat.reshape(len(b), -1))
            at, codes, missed = codec.encode(units)
            looks = codec.probes(units, cosine, margin)
            probes = [np.flatnonzero(row).astype(np.int32) for row in looks]
            yield pa.RecordBatch.from_arrays(
                [b["id"], b["copies"], pa.array([u.tobytes() for u in units]), pa.array(at.astype(np.int32)),
                 pa.array([c.tobytes() for c in codes]), pa.array(missed), pa.array(probes, pa.list_(pa.int32())),
                 pa.array([row.tobytes() for row in np.packbits(looks, axis=1)])],
                names=["id", "copies", "unit", "list", "codes", "missed", "probes", "looks"])

    return vectors.mapInArrow(run, f"id {kind}, copies long, unit binary, list int, codes binary, missed double, "
                                   "probes array<int>, looks binary")


def _forest(parent: np.ndarray, nodes: np.ndarray) -> None:
    """Join ``nodes`` into one tree; ``parent`` holds the smallest position of each tree."""
    roots = nodes
    while True:
        up = parent[roots]
        if (up == roots).all():
            break
        roots = up
    parent[roots] = parent[nodes] = roots.min()


def _compare(codec: Codec, cosine: float, kind: str):
    """Links of one block of asking vectors with one block of a list's members.

    Returns the number of vectors that each links with, and rows that join
    linked vectors by as few links as connect them. A member that does not look
    into the asking vector's list itself gets its share of the link here.
    """
    def run(key: tuple, asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(members):
            return pd.DataFrame({"id": [], "found": [], "other": []})
        q = _matrix(asking["unit"]).reshape(len(asking), -1)
        x = _matrix(members["x"]).reshape(len(members), -1)
        codes = np.frombuffer(b"".join(members["codes"]), np.uint8).reshape(len(members), -1)
        least = (cosine - _SLACK - members["missed"].to_numpy()).astype(np.float32)
        qid, xid, copies = asking["id"].to_numpy(), members["member"].to_numpy(), members["copies"].to_numpy()
        home, own = asking["home"].to_numpy(), asking["own_copies"].to_numpy()
        looks = np.frombuffer(b"".join(members["looks"]), np.uint8).reshape(len(members), -1)
        names, place = np.unique(np.concatenate([qid, xid]), return_inverse=True)
        parent, found, answered = np.arange(len(names)), np.zeros(len(q), np.int64), np.zeros(len(x), np.int64)
        for i in range(0, len(q), 256):
            a, b = np.nonzero(codec.rate(q[i:i + 256], key[0], codes) >= least)
            for j in range(0, len(a), 1 << 16):
                a2, b2 = a[j:j + (1 << 16)] + i, b[j:j + (1 << 16)]
                true = (np.einsum("ij,ij->i", q[a2], x[b2]) >= cosine) & (qid[a2] != xid[b2])
                a2, b2 = a2[true], b2[true]
                np.add.at(found, a2, copies[b2])
                at = home[a2]
                one_way = (looks[b2, at >> 3] >> (7 - (at & 7)) & 1) == 0
                np.add.at(answered, b2[one_way], own[a2[one_way]])
                cuts = np.flatnonzero(np.diff(a2)) + 1
                for s, e in zip([0, *cuts], [*cuts, len(a2)]):
                    if e > s:
                        _forest(parent, np.append(place[len(q):][b2[s:e]], place[a2[s]]))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        joined = np.flatnonzero(parent != np.arange(len(names)))
        some, more = found > 0, answered > 0
        return pd.DataFrame({"id": np.concatenate([qid[some], xid[more], names[joined]]),
                             "found": np.concatenate([found[some], answered[more], np.zeros(len(joined), np.int64)]),
                             "other": np.concatenate([qid[some], xid[more], names[parent[joined]]])})

    return run, f"id {kind}, found long, other {kind}"


def _near(distinct: DataFrame, size: int, cosine: float, margin: float) -> DataFrame:
    """Links among ``size`` distinct vectors of one length, as rows of ``_compare``."""
    kind = distinct.schema["first"].dataType.simpleString()
    sample = distinct.orderBy(F.xxhash64("h1", "h2")).limit(SAMPLE_VECTORS).select("embedding").toPandas()
    codec = Codec(_unit(np.stack(sample["embedding"])), min(MOST_LISTS, len(sample), max(1, size // LIST_VECTORS)))
    index = materialize(_index(distinct.select(F.col("first").alias("id"), "copies", "embedding"), codec, cosine, margin), "index")
    asking = index.select("id", "unit", F.col("list").alias("home"), F.col("copies").alias("own_copies"),
                          F.explode("probes").alias("list"))

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("id") / BLOCK_VECTORS).cast("int").alias(name))

    # At most MOST_LISTS rows.
    grid = F.broadcast(blocks(index, "x_blocks").join(blocks(asking, "q_blocks"), "list"))
    block = ["list", "q_block", "x_block"]

    def spread(side: str, over: str) -> tuple:
        own = F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks")).cast("int")
        return own.alias(f"{side}_block"), F.explode(F.sequence(F.lit(0), F.col(f"{over}_blocks") - 1)).alias(
            f"{over}_block")

    q = asking.join(grid, "list").select("id", "unit", "home", "own_copies", "list", *spread("q", "x"))
    x = index.join(grid, "list").select("list", "copies", "codes", "missed", "looks", F.col("id").alias("member"),
                                        F.col("unit").alias("x"), *spread("x", "q"))
    x = x.select(*[F.col(c).alias(c) for c in x.columns])  # columns of its own, as both sides stem from one table
    run, schema = _compare(codec, cosine, kind)
    return materialize(q.groupBy(*block).cogroup(x.groupBy(*block)).applyInPandas(run, schema), "near")


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 cosine: float = COSINE, margin: float = MARGIN) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors link when their cosine is at least ``cosine``. ``n_links``
    counts the other vectors that one links with directly, ``component_id`` is
    the smallest id that links reach, and ``kept`` marks the vector of that id.
    A wider ``margin`` finds more of the links between lists, as said at ``MARGIN``.

    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing. Vectors of different lengths do not link; each length is a
    search of its own. Rows that repeat both id and vector count once, and rows that
    repeat an id alone share their links. A row without an id links with nothing.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("embedding"))
    sound = rows.where(F.col("id").isNotNull()
                       & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0))
    mark = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    sound = sound.select("id", "embedding", *mark)
    equal = sound.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"),
                                          F.first("embedding").alias("embedding"))
    distinct = materialize(equal, "vectors")
    copies = sound.join(distinct.where("copies > 1").select("h1", "h2", "first", "copies"), ["h1", "h2"]).select(
        "id", "first", (F.col("copies") - 1).alias("found")).distinct()
    found, links = copies.select("id", "found"), copies.select(F.col("id").alias("a"), F.col("first").alias("b"))
    for length in distinct.groupBy(F.size("embedding").alias("n")).count().where("count > 1").orderBy("n").collect():
        near = _near(distinct.where(F.size("embedding") == length["n"]), length["count"], cosine, margin)
        near_found = near.where("found > 0").groupBy("id").agg(F.sum("found").alias("found"))
        found = found.union(near_found).union(copies.where("id <> first").join(
            near_found.withColumnRenamed("id", "first").withColumnRenamed("found", "more"), "first").select("id", "more"))
        links = links.union(near.where("id <> other").select("id", "other"))
    group = components(links)
    total = found.groupBy("id").agg(F.sum("found").alias("n_links"))
    return (rows.select("id").join(total, "id", "left").join(group.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(vec_id) == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
