"""Language of a text by the nearest of several centroids per language.

A text is a vector of hashed three-byte runs, weighted by how rare each is in
the training sample and scaled to length one. Every language has a few
centroids, found by clustering its sample. The centroid of highest cosine
names the language. A text further from it than nearly all of its sample is
marked as not ``near``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from polyprism.llm.samples import fold, sample_per_label
from polyprism.llm.words import Texts, slices, texts_of

SAMPLE_DOCS = 400  # most documents of each language that centroids are fitted on
CENTROIDS = 3
BITS = 13
REJECT_SHARE = 0.01  # share of a centroid's own sample that would count as too far

_fold = np.arange(256, dtype=np.uint32)
_fold[65:91] += 32
_letter = np.zeros(256, bool)
_letter[97:123] = True
_letter[128:] = True
_fold[~_letter[_fold]] = 32


def _counts(t: Texts) -> np.ndarray:
    """How often each hashed run of three bytes occurs in each text, between letters and single gaps."""
    b = _fold[t.data]
    runs = np.zeros(len(b), np.int64)
    if len(b) > 2:
        mixed = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761)
        runs[:-2] = mixed >> np.uint32(32 - BITS)
    out = np.zeros((len(t), 1 << BITS), np.float32)
    for i, (s, e) in enumerate(zip(t.offsets[:-1], t.offsets[1:])):
        if e - s > 2:
            out[i] = np.bincount(runs[s:e - 2], minlength=1 << BITS)
    return out


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _has_letter(t: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    plain = _letter[_fold[t.data]] & (t.data < 128)
    some = np.diff(np.concatenate([[0], np.cumsum(plain)])[t.offsets]) > 0
    for i in np.flatnonzero(~some):
        some[i] = any(c.isalpha() for c in t.data[t.offsets[i]:t.offsets[i + 1]].tobytes().decode())
    return some


class Centroids:
    """Clustered centroids of every label of a sample; its ``counts`` are turned into vectors in place."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray) -> None:
        present = (counts > 0).sum(0)
        self.rarity = np.where(present > 0, np.log((1 + len(counts)) / (1 + present)) + 0.1, 0).astype(np.float32)
        vectors = np.log1p(counts, out=counts)
        vectors *= self.rarity
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
        names, centres, floors = [], [], []
        for name in np.unique(labels):
            own = vectors[labels == name]
            at = own[np.random.default_rng(5).permutation(len(own))[:CENTROIDS]]
            for _ in range(8):
                nearest = np.argmax(own @ at.T, axis=1)
                at = _scaled(np.stack([own[nearest == k].sum(0) if (nearest == k).any() else at[k]
                                       for k in range(len(at))]))
            near = own @ at.T
            for k in range(len(at)):
                mine = near[np.argmax(near, axis=1) == k, k]
                names.append(str(name))
                centres.append(at[k])
                floors.append(np.quantile(mine, REJECT_SHARE) if len(mine) else 1.0)
        self.names, self.centres, self.floors = np.array(names, object), np.stack(centres), np.array(floors)

    def classify(self, t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Name, cosine and whether that is within the usual distance, for each text."""
        found = [np.empty((0, len(self.names)), np.float32)]
        for i in range(0, len(t), 256):
            at = t.offsets[i:i + 257]
            found.append(_scaled(np.log1p(_counts(Texts(t.data[at[0]:at[-1]], at - at[0]))) * self.rarity)
                         @ self.centres.T)
        near = np.concatenate(found)
        best = np.argmax(near, axis=1)
        score = np.clip(near[np.arange(len(best)), best], 0, 1)
        return self.names[best], score.astype(float), score >= self.floors[best]


@F.arrow_udf(BinaryType())
def _run_counts(texts: pa.Array) -> pa.Array:
    """The runs that each text has and how often, as two rows of 32-bit numbers."""
    out = []
    for i in range(0, len(texts), 256):
        for row in _counts(texts_of(texts[i:i + 256])):
            at = np.flatnonzero(row)
            out.append(np.stack([at, row[at]]).astype(np.uint32).tobytes())
    return pa.array(out, pa.binary())


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> Centroids | None:
    """Centroids from at most ``most`` documents of each label; None without labelled documents."""
    sample = sample_per_label(docs, labels, most).select("label", _run_counts("text").alias("runs")).toPandas()
    counts = np.zeros((len(sample), 1 << BITS), np.float32)
    for row, runs in zip(counts, sample["runs"]):
        at, n = np.frombuffer(runs, np.uint32).reshape(2, -1)
        row[at] = n
    return Centroids(counts, sample["label"].to_numpy()) if len(sample) else None


def add_language(docs: DataFrame, model: Centroids | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct column of ``lang``, ``score`` (cosine, 0 to 1) and ``near``.

    A text that is null or has no letter of any script gets ``und`` with score 0, and so does every
    text without a model. A column already named ``into`` is replaced.
    """
    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                             StructField("near", BooleanType())]))
    def language(texts: pa.Array) -> pa.Array:
        names, scores, nears = [np.empty(0, object)], [np.empty(0)], [np.empty(0, bool)]
        for i, j in slices(texts):
            t = texts_of(texts[i:j])
            known = _has_letter(t) & (model is not None)
            name, score, near = model.classify(t) if model else (np.full(len(t), "und", object), np.zeros(len(t)), known)
            names.append(np.where(known, name, "und"))
            scores.append(np.where(known, score, 0))
            nears.append(near & known)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores)),
                                           pa.array(np.concatenate(nears))], names=["lang", "score", "near"])

    return docs.withColumn(into, language.asNondeterministic()(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is kept out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    named = docs.select(F.col("doc_id").alias("id"), F.col("text"), F.col("lang").alias("label"))
    labels = named.where(F.col("label").isNotNull() & F.col("text").isNotNull() & (fold("id", 5) != 0))
    return add_language(docs.select("doc_id", "text"), fit(named, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score", "language.near")
