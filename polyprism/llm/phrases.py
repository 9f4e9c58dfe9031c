"""Collocations: phrases that occur more often than their parts suggest, from an FM-index per shard.

Texts are cut into shards of some megabytes. In each, the words of one language
become numbers and a Burrows-Wheeler transform, sorted as deep as the longest
phrase. An interval of its rows stands for a phrase; taking in the word before
and the word after it leads to the longer phrases, with their counts. Counts
add up across shards.

Phrases grow by one word at a time. A long phrase is looked for only where both
its first and its last words form a frequent phrase. A bitmap of fixed size
tells which are: it can let a rare phrase through, which its count then drops,
but never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polyprism.llm.words import _STEPS, Texts, mix, slices, span_hashes, texts_of, word_spans
from polyprism.session import materialize

SHARD_BYTES = 12 << 20
BITS = 27  # the bitmap of frequent phrases has 2**27 bits, 16 MB

_SCHEMA = "lang string, phrase string, n long, bit int"
_ROWS = 1 << 16  # phrases sent on at a time
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def cut_at_breaks(t: Texts, most_bytes: int) -> Texts:
    """Part texts longer than ``most_bytes`` where a phrase ends anyway."""
    more = []
    for a, b in zip(t.offsets[:-1], t.offsets[1:]):
        while b - a > most_bytes:
            breaks = np.flatnonzero(_BREAK[t.data[a + most_bytes:b]])
            if not len(breaks):
                break
            a += most_bytes + breaks[0] + 1
            more.append(a)
    return Texts(t.data, np.sort(np.concatenate([t.offsets, np.array(more, np.int64)]))) if more else t


class PhraseIndex:
    """FM-index over the words of some texts, for phrases of up to ``longest`` words.

    Number 0 stands for a break. Rows are sorted by the words that follow, so all
    places of a phrase are neighbours. ``follows`` leads from the row of a place to
    the row of the place after it.
    """

    def __init__(self, t: Texts, longest: int) -> None:
        starts, ends, _ = word_spans(t, _WORD)
        hashes = span_hashes(t.data, starts, ends, fold_case=True)
        self.hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        raw = t.data.tobytes()
        self.words = pa.array([raw[a:b].lower() for a, b in zip(starts[first].tolist(), ends[first].tolist())],
                              pa.binary()).cast(pa.string())
        self.total = len(word)
        self.counts = np.bincount(word, minlength=len(first))
        if longest == 1 or not len(word):
            self.first = self.follows = np.empty(0, np.int64)
            return
        breaks = np.concatenate([np.flatnonzero(_BREAK[t.data]), t.offsets[1:-1] - 0.5])
        before = np.searchsorted(np.sort(breaks), starts)  # breaks before each word
        gap = np.flatnonzero(np.diff(before)) + 1
        text = np.insert(word.astype(np.int32) + 1, np.append(gap, len(word)), 0)
        keys = [np.roll(text, -k) for k in range(longest)]
        transform = text[np.lexsort(keys[::-1]) - 1]  # the word before each row
        self.follows = np.argsort(transform, kind="stable")
        self.first = transform[self.follows]

    def phrases(self, size: int, frequent: np.ndarray | None, salt: np.uint64
                ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Phrases of ``size`` words: their word numbers from 0, their counts and their bits.

        ``frequent`` is the bitmap of frequent phrases one word shorter.
        """
        if size == 1:
            every = np.arange(len(self.hashes))
            return [every], self.counts, self._bits([every], salt)
        rows, words = np.arange(len(self.first)), []
        for _ in range(size):
            words.append(self.first[rows])
            rows = self.follows[rows]
        whole = np.logical_and.reduce([w > 0 for w in words[:-1]])
        known = np.zeros(len(whole), bool)
        shorter, group, _ = self._intervals([w[whole] - 1 for w in words[:-1]])
        bits = self._bits(shorter, salt)
        known[whole] = (frequent[bits >> 3] >> (bits & 7) & 1).astype(bool)[group]
        grows = known & known[self.follows]  # the first words and the last words are both frequent
        longer, _, counts = self._intervals([w[grows] - 1 for w in words])
        return longer, counts, self._bits(longer, salt)

    @staticmethod
    def _intervals(words: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Join neighbouring rows of equal words: the words, each row's interval, and the sizes."""
        if not len(words[0]):
            return words, np.empty(0, np.int64), np.empty(0, np.int64)
        new = np.concatenate([[True], np.logical_or.reduce([w[1:] != w[:-1] for w in words])])
        at = np.flatnonzero(new)
        return [w[at] for w in words], np.cumsum(new) - 1, np.diff(at, append=len(new))

    def _bits(self, words: list[np.ndarray], salt: np.uint64) -> np.ndarray:
        """The place of each phrase in the bitmap."""
        mixed = reduce(np.add, (self.hashes[w] * _STEPS[k] for k, w in enumerate(words)), salt)
        return (mix(mixed) >> np.uint64(64 - BITS)).astype(np.int32)


def _count_in_shards(docs: DataFrame, size: int, bitmap: bytes | None, shard_bytes: int) -> DataFrame:
    """Phrases of ``size`` words with their counts, per shard; an empty phrase counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap) if bitmap else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(shared.value, np.uint8) if shared else None
        for batch in batches:
            for i, j in slices(batch.column("text"), shard_bytes):
                part = batch.slice(i, j - i)
                for lang in part.column("lang").unique().to_pylist():
                    texts = part.filter(pc.equal(part.column("lang"), lang)).column("text")
                    t = cut_at_breaks(texts_of(texts), shard_bytes)
                    for k, m in _ranges(t, shard_bytes):
                        yield from counted(Texts(t.data[t.offsets[k]:t.offsets[m]], t.offsets[k:m + 1] - t.offsets[k]),
                                           lang, frequent)

    def counted(t: Texts, lang: str, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        index = PhraseIndex(t, size)
        if not index.total:
            return
        name = np.frombuffer(b"\x00" + lang.encode(), np.uint8)
        words, n, bits = index.phrases(size, frequent, span_hashes(name, np.array([0]), np.array([len(name)]))[0])
        if size == 1:
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": [""], "n": [index.total],
                                              "bit": pa.array([0], pa.int32())})
        for a in range(0, len(n), _ROWS):
            names = [index.words.take(pa.array(w[a:a + _ROWS])) for w in words]
            phrase = pc.binary_join_element_wise(*names, " ") if size > 1 else names[0]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(phrase)), "phrase": phrase,
                                              "n": n[a:a + _ROWS].astype(np.int64), "bit": bits[a:a + _ROWS]})

    return docs.mapInArrow(count, _SCHEMA)


def _ranges(t: Texts, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``most_bytes``, or of one longer text."""
    i = 0
    while i < len(t):
        j = max(i + 1, int(np.searchsorted(t.offsets, t.offsets[i] + most_bytes, "right")) - 1)
        yield i, j
        i = j


def _bitmap(phrases: DataFrame) -> bytes:
    """A bitmap of the phrases, put together in Spark from blocks of 32768 bits."""
    blocks = phrases.groupBy(F.shiftright("bit", 15).alias("block")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767).cast("long")).alias("bits"))
    out = bytearray(1 << BITS - 3)
    for row in blocks.toLocalIterator():
        out[row.block << 12:row.block + 1 << 12] = row.bits
    return bytes(out)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3,
                  least: int = 10, shard_bytes: int = SHARD_BYTES) -> list[DataFrame]:
    """For each length from 1, the phrases found at least ``least`` times: ``lang``, ``phrase``, ``n``.

    The first table also has each language's count of all words, under an empty phrase.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    tables, bitmap = [], None
    for size in range(1, longest + 1):
        counts = (_count_in_shards(docs.where("text is not null"), size, bitmap, shard_bytes)
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.first("bit").alias("bit"))
                  .where((F.col("n") >= least) | (F.col("phrase") == "")))
        tables.append(materialize(counts, f"phrases-{size}"))
        if size < longest:
            bitmap = _bitmap(tables[-1].where("phrase != ''"))
    return [t.drop("bit") for t in tables]


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 covered: int = 50, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Phrases of 2 to ``longest`` words found at least ``least`` times, with what speaks for them.

    Words are lower-cased (A-Z) and parted by spaces and tabs; a phrase does not go across ``. , ; : ! ?``
    or a line end. Everything is counted per language; a null one counts as ``und``. Of each phrase cut in
    two, ``l`` and ``r`` are the counts of its parts and ``score`` is a million times ``a * a / (l * r)``,
    rounded down, at the cut that scores lowest. ``left`` and ``right`` are the counts of the most frequent
    phrase with one more word before or after, 0 if none is frequent. If one of them is at least ``covered``
    per cent of ``a``, the phrase is only a part of that one and left out. Null and empty texts have no
    phrases, repeated rows count again, and other columns of ``docs`` play no part.
    """
    counts = phrase_counts(docs, text, lang, longest, least, shard_bytes)
    parts = reduce(DataFrame.unionByName, counts)
    total = counts[0].where("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    found = []
    for size in range(2, longest + 1):
        phrases = counts[size - 1]
        cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array(*map(F.lit, range(1, size)))).alias("k")) \
            .withColumn("head", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ")) \
            .withColumn("tail", F.array_join(F.slice(words, F.col("k") + 1, F.lit(size)), " "))
        for side, count in (("head", "l"), ("tail", "r")):
            cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
        wide = "cast({} as decimal(38, 0))"
        score = F.expr(f"({wide.format('a')} * {wide.format('a')} * 1000000) div ({wide.format('l')} * {wide.format('r')})")
        best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        if size < longest:
            longer = counts[size].select("lang", "n", F.explode(F.array(
                F.struct(F.array_join(F.slice(words, 1, size), " ").alias("phrase"), F.lit(False).alias("before")),
                F.struct(F.array_join(F.slice(words, 2, size), " ").alias("phrase"), F.lit(True).alias("before")))).alias("p"))
            ends = longer.groupBy("lang", "p.phrase").agg(F.max(F.when(F.col("p.before"), F.col("n"))).alias("left"),
                                                          F.max(F.when(~F.col("p.before"), F.col("n"))).alias("right"))
            best = best.join(ends, ["lang", "phrase"], "left").na.fill(0, ["left", "right"])
        else:
            best = best.withColumns({"left": F.lit(0).cast("long"), "right": F.lit(0).cast("long")})
        found.append(best)
    return (reduce(DataFrame.unionByName, found)
            .where(100 * F.greatest("left", "right") < covered * F.col("a")).join(total, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score", "left", "right"))


def top_collocations(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """Each language's phrases of highest score in the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "left", "right"))
