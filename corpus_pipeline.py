"""Turns raw documents into tokens for training, stage by stage.

Every stage reads the table that the stage before it wrote. Repetitive and
toxic documents go, one document of each group of near copies stays, the rest
is put in an order that mixes the sources evenly and then encoded. Sorted by
``slot``, the result has that order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from polyprism.llm import mixing, near_copies, pieces, quality, toxicity
from polyprism.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that largely repeat themselves or hardly have words."""
    return quality.drop_repetitive(docs)


def toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labels table."""
    model = toxicity.fit_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort documents so that any stretch of them holds the sources in their target shares."""
    return mixing.in_mixed_order(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and its slot in the mix of sources.

    A table of several files is not read in the order it was written in, so the
    slots are worked out again; the same rows always get the same ones.
    """
    return pieces.add_pieces(mixing.schedule(docs), pieces.model_in()).select(
        "doc_id", "source", "mix.slot", "pieces.ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("toxic_texts", toxic_texts),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
