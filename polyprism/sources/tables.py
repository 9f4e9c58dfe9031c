"""Readers for the polymer tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["polymer_train", "polymer_test", "extra_labels", "supplied_descriptors",
          "upload_files"]

# Structure column of each table.
STRUCTURE_COLUMN = {
    "polymer_train": "SMILES",
    "polymer_test": "SMILES",
    "extra_labels": "smiles",
    "supplied_descriptors": "smiles",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polymer_train")


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polymer_test")


def descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supplied_descriptors")


def extra_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extra_labels")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")
