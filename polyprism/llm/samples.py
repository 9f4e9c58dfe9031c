"""Bounded samples of labelled documents for fitting classifiers, and repeatable hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Which of so many folds a document belongs to, from the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_label(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` documents of each label, picked by a hash of their id.

    ``docs`` and ``labels`` share the column ``id``. Labels are few, so the picked ids are a short list.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    picked = labels.select("id", "label").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most)
    return docs.select("id", "text").join(F.broadcast(picked.drop("_n")), "id").select("text", "label")
