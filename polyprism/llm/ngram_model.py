"""Interpolated modified Kneser-Ney language model over word pairs, counted in Spark.

The model is a folder of sorted arrays on storage that all machines mount.
Words and word pairs are dealt over shards, and every shard is one file of
each kind, written by one task. Scoring tasks map the files into memory, so
the machine's page cache holds what texts touch, once for all its workers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from polyprism.llm.samples import fold
from polyprism.llm.words import slices, span_hashes, texts_of, word_spans
from polyprism.session import scratch_path

_COUNTED = 32 << 20  # bytes of text counted at a time; more of them means fewer counts to send
_SCORED = 4 << 20  # bytes of text scored at a time
_U = np.uint64
_END = 1  # stands for a text's end; hashes of words are even
_START = (1 << 31) - 1  # the word number of what comes before a text


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of each text and its end, in a row, and where each text begins."""
    t = texts_of(column)
    starts, ends, first = word_spans(t)
    hashes = (span_hashes(t.data, starts, ends, fold_case=True) >> _U(2)).astype(np.int64) << 1
    return np.insert(hashes, first[1:], _END), first + np.arange(len(first))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ascending keys and the sum of each one's numbers; equal keys stand together."""
    if not len(keys):
        return keys, n
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n, first)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated or second attempt of the task does no harm."""
    part = f"{folder}/{name}.{os.getpid()}.{os.urandom(4).hex()}.part"
    with open(part, "wb") as f:
        np.save(f, values)
    os.replace(part, f"{folder}/{name}.npy")


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    rough = [0.0, *(k - (k + 1) * y * above / own if own else y * k
                    for k, own, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))]
    return np.clip(rough, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class NgramModel:
    """Where the arrays are, and the few numbers that belong to the whole corpus."""

    folder: str
    shards: int
    tokens: int
    words: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int

    def __post_init__(self) -> None:
        self._open: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def array(self, name: str, shard: int) -> np.ndarray:
        """One shard of an array, mapped into memory; empty if nothing fell into it."""
        key = f"{name}-{shard}"
        if key not in self._open:
            path = f"{self.folder}/{key}.npy"
            self._open[key] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.empty(0, np.int64)
        return self._open[key]

    def _sharded(self, shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with the places of the items that belong to it."""
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for k in np.flatnonzero(np.diff(edges)):
            yield int(k), order[edges[k]:edges[k + 1]]

    def _find(self, name: str, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Place of each key in its shard, -1 if it is not there. Keys ascend."""
        out = np.full(len(keys), -1)
        for k, at in self._sharded(shard):
            known = self.array(name, k)
            if len(known):
                place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                out[at] = np.where(known[place] == keys[at], place, -1)
        return out

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each word hash, -1 if the corpus does not have it. Hashes ascend."""
        shard = (words >> 1) % self.shards
        place = self._find("words", words, shard)
        return np.where(place < 0, -1, place * self.shards + shard)

    def read(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """What an array holds for each word number; 0 for words that the corpus does not have."""
        out = np.zeros(len(numbers), np.int64)
        known = np.flatnonzero(numbers >= 0)
        for k, at in self._sharded(numbers[known] % self.shards):
            out[known[at]] = self.array(name, k)[numbers[known[at]] // self.shards]
        return out

    def pair_shard(self, keys: np.ndarray) -> np.ndarray:
        """Both words decide, so that pairs of one frequent word spread over all shards."""
        return ((keys >> 32) + (keys & 0xFFFFFFFF) // self.shards) % self.shards

    def pair_keys(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers and pairs of a row of texts: distinct hashes, each token's place among them, and keys."""
        distinct, which = np.unique(hashes, return_inverse=True)
        number = self.number(distinct)[which]
        before = np.concatenate([[0], number[:-1]])
        before[first[:-1]] = _START
        return distinct, which, np.where((before < 0) | (number < 0), -1, before << 32 | number)

    def score(self, column: pa.Array) -> np.ndarray:
        """For each text: tokens, known tokens, add-one-half unigram score and the model's log10 probability."""
        hashes, first = _tokens(column)
        distinct, which, keys = self.pair_keys(hashes, first)
        number = self.number(distinct)
        count, preceded = self.read("counts", number), self.read("preceded", number)
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        # A word alone: by how many different words come before it, mixed with an even chance for every word.
        d, uniform = self.word_discounts, 1 / (self.words + 1)
        left = sum(d[k] * n for k, n in enumerate(self.word_kinds)) / max(self.pairs, 1) if self.pairs else 1.0
        alone = np.maximum(preceded - d[np.minimum(preceded, 3)], 0) / max(self.pairs, 1) + left * uniform
        # After a word: by how often the pair occurs, mixed with the word alone.
        d = self.pair_discounts
        total = np.where(number < 0, 0, count)
        rest = sum(d[k] * self.read(f"after{k}", number) for k in (1, 2, 3)) / np.maximum(total, 1)
        rest = np.where(total > 0, rest, 1.0)
        found, pair = np.unique(keys, return_inverse=True)
        place = self._find("pairs", found, self.pair_shard(found))
        times = np.zeros(len(found), np.int64)
        for k, at in self._sharded(self.pair_shard(found)):
            hit = at[place[at] >= 0]
            if len(hit):
                times[hit] = self.array("times", k)[place[hit]]
        times = times[pair]
        before = np.concatenate([[0], which[:-1]])
        context, spare = total[before], rest[before]
        context[first[:-1]], spare[first[:-1]] = self.start
        p = np.maximum(times - d[np.minimum(times, 3)], 0) / np.maximum(context, 1) + spare * alone[which]
        known = np.concatenate([[0], np.cumsum(count[which] > 0)])
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (base[which], np.log10(p))]
        return np.stack([np.diff(first), np.diff(known[first]), *(np.diff(s[first]) for s in sums)], axis=1)


def _mounted(path: str) -> str:
    """The path of a folder that every machine mounts."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{path} is not a mounted folder, which memory-mapped arrays need")
    return url.path


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j in slices(b["text"], _COUNTED):
                words, n = np.unique(_tokens(b["text"][i:j])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["key", "n"])

    return docs.mapInArrow(run, "key long, n long")


def _pair_counts(docs: DataFrame, model: NgramModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j in slices(b["text"], _COUNTED):
                keys, n = np.unique(model.pair_keys(*_tokens(b["text"][i:j]))[2], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.pair_shard(keys).astype(np.int32)), pa.array(keys), pa.array(n)],
                    names=["shard", "key", "n"])

    return docs.mapInArrow(run, "shard int, key long, n long")


def _per_shard(rows: DataFrame, shards: int, finish, schema: str) -> DataFrame:
    """Call ``finish(shard, keys, n)`` with the ascending distinct keys and summed numbers of each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for b in batches:
            if len(b):
                shard = b["shard"][0].as_py()
                parts.append(_summed(b["key"].to_numpy(), b["n"].to_numpy()))
        if parts:
            keys, n = _summed(*(np.concatenate(x) for x in zip(*parts)))
            yield from finish(shard, keys, n)

    return rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("key").mapInArrow(run, schema)


def fit(docs: DataFrame, folder: str | None = None, shards: int | None = None) -> NgramModel:
    """Count ``docs`` (text) and write the model to a new folder under ``folder``.

    ``folder`` must be mounted by all machines; by default it is the session's checkpoint folder.
    ``shards`` is the number of files of each kind, by default that of shuffle partitions.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = _mounted(scratch_path(spark, "ngram-model") if folder is None else f"{folder}/{os.urandom(8).hex()}")
    os.makedirs(folder)

    def save_words(shard: int, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        _save(folder, f"words-{shard}", keys)
        _save(folder, f"counts-{shard}", n)
        ends = int(n[keys == _END].sum())
        yield pa.RecordBatch.from_pydict({"words": [len(keys)], "tokens": [int(n.sum())], "texts": [ends]})

    words = _word_counts(docs).withColumn("shard", (F.shiftright("key", 1) % shards).cast("int"))
    total = _per_shard(words, shards, save_words, "words long, tokens long, texts long").groupBy().sum().head()
    n_words, n_tokens, n_texts = (int(x or 0) for x in total)
    model = NgramModel(folder, shards, n_tokens, n_words, np.zeros(4), np.zeros(4), 0)

    def save_pairs(shard: int, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Also tells how many pairs of each count every word begins, and how many it ends."""
        _save(folder, f"pairs-{shard}", keys)
        _save(folder, f"times-{shard}", n)
        kind = np.minimum(n, 3)
        sides = np.concatenate([(keys >> 32) << 2 | kind, (keys & 0xFFFFFFFF) << 2])
        key, many = np.unique(sides, return_counts=True)
        for i in range(0, len(key), 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(key[i:i + (1 << 18)]), pa.array(many[i:i + (1 << 18)])],
                                             names=["key", "n"])
        of_count = np.bincount(np.minimum(n, 5), minlength=5)[1:5]
        yield pa.RecordBatch.from_arrays([pa.array(-np.arange(1, 5)), pa.array(of_count)], names=["key", "n"])

    sides = _per_shard(_pair_counts(docs, model), shards, save_pairs, "key long, n long")
    # Word numbers go to the shard that they came from; those before a text and the counts of counts go to the first.
    number = F.shiftright("key", 2)
    own = F.when((F.col("key") < 0) | (number == _START), 0).otherwise(number % shards).cast("int")

    def save_sides(shard: int, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = len(model.array("words", shard))
        start = keys >> 2 == _START
        for kind, name in enumerate(["preceded", "after1", "after2", "after3"]):
            mine = (keys >= 0) & ~start & (keys & 3 == kind)
            values = np.zeros(size, np.int64)
            values[(keys[mine] >> 2) // shards] = n[mine]
            _save(folder, f"{name}-{shard}", values)
            if kind == 0:
                of_count = np.bincount(np.minimum(values, 5), minlength=6)
                more = [int(of_count[3:].sum()), int(values.sum())]
        few = dict(zip(keys[(keys < 0) | start].tolist(), n[(keys < 0) | start].tolist()))
        yield pa.RecordBatch.from_pydict(
            {f"w{k}": [int(of_count[k])] for k in range(1, 5)} | {"w3up": more[:1], "pairs": more[1:]}
            | {f"p{k}": [few.get(-k, 0)] for k in range(1, 5)}
            | {f"s{k}": [few.get(_START << 2 | k, 0)] for k in range(1, 4)})

    names = ["w1", "w2", "w3", "w4", "w3up", "pairs", "p1", "p2", "p3", "p4", "s1", "s2", "s3"]
    each = _per_shard(sides.withColumn("shard", own), shards, save_sides, ", ".join(f"{n} long" for n in names))
    t = {n: int(v or 0) for n, v in zip(names, each.groupBy().sum().head())}
    model.pair_discounts = _discounts([t["p1"], t["p2"], t["p3"], t["p4"]])
    model.word_discounts = _discounts([t["w1"], t["w2"], t["w3"], t["w4"]])
    model.word_kinds, model.pairs = [0, t["w1"], t["w2"], t["w3up"]], t["pairs"]
    spare = sum(model.pair_discounts[k] * t[f"s{k}"] for k in (1, 2, 3))
    model.start = (n_texts, spare / n_texts if n_texts else 1.0)
    return model


_SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                      StructField("base_score", DoubleType()), StructField("score", DoubleType())])


def scored(model: NgramModel, text: str = "text") -> Column:
    """A struct of ``n_tokens`` (words and the text's end), ``n_known``, ``base_score`` and ``score`` of each text.

    Both scores are log10 probabilities of the whole text. Case of A-Z is ignored. Null, empty and
    blank texts consist of their end alone. Perplexity is ``pow(10, -score / n_tokens)``.
    """
    @F.arrow_udf(_SCORES)
    def score(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, 4)), *(model.score(texts[i:j]) for i, j in slices(texts, _SCORED))])
        return pa.StructArray.from_arrays([pa.array(rows[:, 0].astype(np.int64)), pa.array(rows[:, 1].astype(np.int64)),
                                           pa.array(rows[:, 2].copy()), pa.array(rows[:, 3].copy())], names=_SCORES.names)

    return score.asNondeterministic()(F.col(text))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs.where(fold("doc_id", 5) != 1).select("text"))
    return docs.withColumn("s", scored(model)).select(
        "doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "s.n_tokens", "s.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
