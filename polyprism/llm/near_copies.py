"""Exact similarity join of documents as sets of word shingles, through a token-group matrix.

Two documents link when their shingle sets have a Jaccard similarity of at
least a threshold. No such link is lost and none below it is made:

1. Shingles are ranked by how common they are, rarest first. Two sets that
   link share at least one of each set's few rarest shingles, so only those
   are brought together across documents.
2. Where several documents meet in a shingle, each is compared with the best
   connected one. Verified links partition the documents into groups. A large
   family of near copies becomes one group at a cost in proportion to its size.
3. For documents that still meet others outside their group, the matrix holds
   the union of each group's shingles. A group is opened, and its members
   compared, only if it holds enough of a document's shingles for a link to be
   possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from polyprism.llm.graph import components
from polyprism.llm.words import SHINGLE_WORDS, mix, shingle_set, slices, span_hashes, texts_of, word_spans
from polyprism.session import materialize

SIMILAR_PERCENT = 80
# Shingles fall into 2**BUCKET_BITS buckets by hash; one count for each is all that tasks are told.
BUCKET_BITS = 18
SPREAD = 64
BLOCK_ASKING = 2048  # documents compared with one part of a group in one go, about
BLOCK_SHINGLES = 4 << 20  # shingles of one part of a group, about
BROADCAST_ROWS = 500_000  # longer lists of documents are joined by a shuffle

_U = np.uint64
_PIECE = 4096


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of little text, so that what is made from one stays small."""
    for b in batches:
        for i, j in slices(b["text"]):
            yield b.slice(i, j - i)


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The shingle set of every text, with A-Z read as a-z."""
    t = texts_of(column)
    starts, ends, first = word_spans(t)
    hashes = span_hashes(t.data, starts, ends, fold_case=True)
    for k in range(len(t)):
        yield shingle_set(hashes[first[k]:first[k + 1]], words)


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> _U(64 - BUCKET_BITS)).astype(np.int64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _profile(docs: DataFrame, words: int) -> DataFrame:
    """Set size and fingerprint of each document, and each task's shingle counts by bucket."""
    schema = StructType([docs.schema["id"], StructField("n", LongType()), StructField("f1", LongType()),
                         StructField("f2", LongType()), StructField("piece", IntegerType()),
                         StructField("counts", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(1 << BUCKET_BITS, np.int64), None
        for b in _parts(batches):
            kind, rows = b["id"].type, np.zeros((len(b), 3), _U)
            for k, s in enumerate(_sets(b["text"], words)):
                rows[k] = len(s), s.sum(), mix(s * _U(3)).sum()
                np.add.at(counts, _bucket(s), 1)
            none = pa.nulls(len(b))
            yield pa.RecordBatch.from_arrays(
                [b["id"], *[_signed(np.ascontiguousarray(c)) for c in rows.T], none.cast(pa.int32()),
                 none.cast(pa.list_(pa.int64()))], names=schema.names)
        if kind is not None:
            pieces = counts.reshape(-1, _PIECE)
            none = pa.nulls(len(pieces))
            yield pa.RecordBatch.from_arrays(
                [none.cast(kind), *[none.cast(pa.int64())] * 3, pa.array(range(len(pieces)), pa.int32()),
                 pa.array(list(pieces), pa.list_(pa.int64()))], names=schema.names)

    return docs.mapInArrow(run, schema)


def _bucket_counts(profile: DataFrame) -> np.ndarray:
    """Shingles of all documents in each bucket: 2**BUCKET_BITS numbers, however large the input."""
    each = profile.where("piece is not null").select("piece", F.posexplode("counts").alias("at", "n"))
    total = each.groupBy((F.col("piece") * _PIECE + F.col("at")).alias("bucket")).agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[total["bucket"].to_numpy(np.int64)] = total["n"].to_numpy(np.int64)
    return counts


def _rare_tokens(docs: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """The rarest shingles of every document, as many as a link needs to meet in one of them, and the rank of each.

    The rank of its bucket replaces the leading bits of a shingle's hash, so
    the order of the numbers is the order of rarity. Shingles of very full
    buckets get a share number from the document, which spreads them.
    """
    rank = np.empty(len(counts), np.uint32)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint32)
    full = int(np.searchsorted(np.sort(counts), 4 * counts.mean() + 1000))  # ranks from here on are very full
    schema = StructType([docs.schema["id"], StructField("n", LongType()), StructField("token", LongType()),
                         StructField("at", LongType()), StructField("share", IntegerType())])
    low = _U((1 << (64 - BUCKET_BITS)) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a fingerprint for each text of this task: equal sets need to be sent once
        for b in _parts(batches):
            rows, sizes, tokens, places, shares = [], [], [], [], []
            for k, s in enumerate(_sets(b["text"], words)):
                mark = (len(s), int(s.sum()))
                if not len(s) or mark in seen:
                    continue
                seen.add(mark)
                ranked = (rank[_bucket(s)].astype(_U) << _U(64 - BUCKET_BITS)) | (s & low)
                most = len(s) + 1 - -(-percent * len(s) // 100)
                least = np.sort(np.partition(ranked, most - 1)[:most] if most < len(s) else ranked)
                rows.append(np.full(len(least), k))
                sizes.append(np.full(len(least), len(s)))
                tokens.append(least)
                places.append(np.arange(len(least)))
                shares.append(np.where(least >> _U(64 - BUCKET_BITS) >= _U(full), 1 + mark[1] % SPREAD, 0))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [b["id"].take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(sizes)),
                     _signed(np.concatenate(tokens)), pa.array(np.concatenate(places)),
                     pa.array(np.concatenate(shares).astype(np.int32))],
                    names=schema.names)

    return docs.where("id is not null").mapInArrow(run, schema)


class _TokenUnion:
    """One row of the matrix: the shingles of a group, each with the members that have it."""

    def __init__(self, members: list[tuple[object, np.ndarray]]) -> None:
        self.ids = [i for i, _ in members]
        self.sizes = np.array([len(s) for _, s in members])
        tokens, owner = np.concatenate([s for _, s in members]), np.repeat(np.arange(len(members)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], owner[order]

    def linked(self, own: object, s: np.ndarray, percent: int) -> object | None:
        """A member other than ``own`` that a set links with, if any."""
        lo, hi = np.searchsorted(self.tokens, s, "left"), np.searchsorted(self.tokens, s, "right")
        if 100 * int((hi > lo).sum()) < percent * len(s):
            return None  # the whole group holds too little of the set, so it stays closed
        n = hi - lo
        at = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        shared = np.bincount(self.owner[at], minlength=len(self.ids))
        close = np.flatnonzero((shared > 0) & (100 * shared >= percent * (len(s) + self.sizes - shared)))
        return next((self.ids[k] for k in close if self.ids[k] != own), None)


def _links(docs: DataFrame, asks: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document (id) and group (other) of ``asks`` one link (a, b) with a member, if there is any.

    ``members`` has the documents of the groups with their set sizes (id, other, n). Large groups and
    those that many ask about are split into blocks, so each task holds a bounded part of the matrix.
    """
    grid = (asks.groupBy("other").agg(F.ceil(F.count("id") / BLOCK_ASKING).alias("askers"))
            .join(members.groupBy("other").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts")), "other"))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    block = ["other", "asker", "part"]
    placed = materialize(
        asks.join(grid, "other").select("id", "other", own("askers").alias("asker"), every("parts").alias("part"),
                                        F.lit(True).alias("asks"))
        .union(members.join(grid, "other").select("id", "other", every("askers"), own("parts"), F.lit(False))), "placed")
    placed = F.broadcast(placed) if placed.count() <= BROADCAST_ROWS else placed
    rows = docs.join(placed, "id").repartition(*block).sortWithinPartitions(*block, "asks")
    schema = StructType([StructField(c, docs.schema["id"].dataType) for c in "ab"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, group, union = None, [], None
        for b in _parts(batches):
            found = []
            keys = zip(*(b[c].to_pylist() for c in block))
            for key, own_id, asking, s in zip(keys, b["id"].to_pylist(), b["asks"].to_pylist(), _sets(b["text"], words)):
                if key != here:
                    here, group, union = key, [], None
                if not asking:
                    group.append((own_id, s))
                elif group:
                    union = union or _TokenUnion(group)
                    member = union.linked(own_id, s, percent)
                    if member is not None:
                        found.append((own_id, member))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], b["id"].type) for k in (0, 1)],
                                             names=schema.names)

    return rows.mapInArrow(run, schema)


def _may_link(n: str, at: str, least: str, most: str, left: str, percent: int) -> Column:
    """Whether a set that meets others at its shingle ``at`` can link with one of them.

    The others have between ``least`` and ``most`` shingles, and at most ``left`` from the meeting on.
    Where two sets first meet, neither has shared any of its rarer shingles.
    """
    n, at, least, most, left = (F.col(c) for c in (n, at, least, most, left))
    return ((100 * most >= percent * n) & (100 * n >= percent * least)
            & ((100 + percent) * F.least(n - at, left) >= percent * (n + least)))


def _meetings(rare: DataFrame, percent: int) -> DataFrame:
    """Shingles in which documents meet that may link, each with the document for others to compare with.

    That is the one with the fewest rarer shingles: the original of a family of copies has none of its own.
    """
    here = Window.partitionBy("token", "share")
    seen = rare.withColumns({
        "lo": F.min("id").over(here), "hi": F.max("id").over(here), "least": F.min("n").over(here),
        "most": F.max("n").over(here), "left": F.max(F.col("n") - F.col("at")).over(here),
        "hub": F.min(F.struct("at", "id", "n")).over(here)})
    return seen.where((F.col("share") > 0) | (F.col("lo") != F.col("hi"))
                      & _may_link("n", "at", "least", "most", "left", percent)).select(
        "token", "share", "id", "n", "at", "hub")


def _first_asks(shared: DataFrame, percent: int) -> DataFrame:
    """Each document (id) with those (other, of size m) that it is to be compared with first."""
    hub = shared.select("id", "n", "at", F.col("hub.id").alias("other"), F.col("hub.n").alias("m"),
                        (F.col("hub.n") - F.col("hub.at")).alias("left"))
    spread = shared.where("share > 0").select("token", "hub").distinct()
    top = spread.groupBy("token").agg(F.min("hub").alias("top"))
    above = spread.join(top, "token").select(
        F.col("hub.id").alias("id"), F.col("hub.n").alias("n"), F.col("hub.at").alias("at"),
        F.col("top.id").alias("other"), F.col("top.n").alias("m"), (F.col("top.n") - F.col("top.at")).alias("left"))
    return hub.union(above).where((F.col("id") != F.col("other")) & _may_link("n", "at", "m", "m", "left", percent)
                                  ).groupBy(F.least("id", "other"), F.greatest("id", "other")).agg(
        F.min(F.struct("other", "id", "m")).alias("p")).select("p.id", "p.other", "p.m")


def _more_links(docs: DataFrame, shared: DataFrame, groups: DataFrame, asked: DataFrame,
                words: int, percent: int) -> DataFrame:
    """Links between documents of different groups that still meet in a shingle."""
    size = groups.groupBy("component").agg(F.count("node").alias("size"))
    member = groups.join(size, "component").select(F.col("node").alias("id"), F.col("component").alias("g"), "size")
    placed = shared.drop("share", "hub").join(member, "id", "left").select(
        "token", "id", "n", "at", F.coalesce("g", "id").alias("g"), F.coalesce("size", F.lit(1)).alias("size"))
    mixed = placed.groupBy("token").agg(F.min("g").alias("lo"), F.max("g").alias("hi")).where("lo <> hi")
    placed = materialize(placed.join(mixed.select("token"), "token", "left_semi"), "meetings")

    # The document of the smaller group asks, so that no large group is asked about member by member.
    held = placed.groupBy("token", F.col("g").alias("other"), F.col("size").alias("other_size")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("at")).alias("left"))
    asks = (placed.join(held, "token")
            .where((F.struct("size", "g") < F.struct("other_size", "other"))
                   & _may_link("n", "at", "least", "most", "left", percent))
            .select("id", "other", F.when(F.col("other_size") == 1, F.col("other")).alias("alone")).distinct())
    # Two single documents that were compared before need no second look.
    before = asked.select("id", F.col("other").alias("alone")).union(asked.select("other", "id"))
    asks = materialize(asks.join(before, ["id", "alone"], "left_anti").select("id", "other"), "questions")
    members = placed.groupBy("id", F.col("g").alias("other")).agg(F.max("n").alias("n"))
    return _links(docs, asks, members, words, percent)


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, a document's own
    included. Words are compared with A-Z read as a-z. A text of fewer than
    ``words`` words counts as one shingle; null, empty and blank texts have
    none and link with nothing. Rows that repeat an id count as one document
    that links wherever one of its texts does. A row without an id links with
    nothing and has no component. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    profile = materialize(_profile(docs, words), "sets")
    sets = profile.where("piece is null")
    print_of = ["n", "f1", "f2"]
    first = (sets.where("n > 0 and id is not null").groupBy(*print_of)
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last"))
    copies = materialize(sets.join(first, print_of).where("id <> first").select("id", "first").distinct(), "copies")

    rare = _rare_tokens(docs, _bucket_counts(profile), words, percent)
    shared = materialize(_meetings(rare, percent), "shared")
    asks = materialize(_first_asks(shared, percent), "first-questions")
    single = asks.select(F.col("other").alias("id"), "other", F.col("m").alias("n")).distinct()
    groups = materialize(components(_links(docs, asks, single, words, percent).union(copies)), "groups")
    more = materialize(_more_links(docs, shared, groups, asks, words, percent), "more-links")
    group = groups.select(F.col("node").alias("a"), F.col("component").alias("ga"))
    between = (more.join(group, "a", "left").join(group.toDF("b", "gb"), "b", "left")
               .select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b")))
    joined = components(between).toDF("component", "top")
    own = joined.select(F.col("component").alias("node"), "component", "top")
    placed = (groups.join(joined, "component", "left").select("node", F.coalesce("top", "component").alias("top"))
              .union(own.select("node", "top")).groupBy("node").agg(F.min("top").alias("top")))
    return sets.join(placed.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("top", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies: the one of smallest id, with the columns it came with.

    Rows without an id and rows whose text has no words are their own groups and stay.
    """
    groups = near_copy_groups(docs, doc_id, text)
    later = groups.where(F.col("component_id") < F.col(doc_id)).select(doc_id).distinct()
    return docs.join(later, doc_id, "left_anti")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group and shingle count of every document."""
    return near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
