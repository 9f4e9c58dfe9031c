"""Shared pieces of the polymer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import double_columns, numeric_columns, structure_key
from ..session import materialize
from ..sources import tables

# DuckDB expression for the trimmed structure string (spaces, tabs, CR, LF).
SQL_TRIM = "trim({c}, ' ' || chr(9) || chr(13) || chr(10))"


def sql_finite(c: str) -> str:
    return f"coalesce(isfinite(CAST({c} AS DOUBLE)), false)"


def descriptor_doubles(desc: DataFrame) -> list[str]:
    return double_columns(desc.schema)


def descriptor_numerics(desc: DataFrame) -> list[str]:
    return numeric_columns(desc.schema)


def structures_of(df: DataFrame, column: str = "SMILES") -> DataFrame:
    """Distinct trimmed, non-empty structure strings as column ``smiles``.

    The distinct is a partial aggregate, so a string that holds a large share
    of all rows collapses map-side before the exchange.
    """
    return df.select(structure_key(column).alias("smiles")).where(
        F.col("smiles").isNotNull()).distinct()


def descriptors_for(desc: DataFrame, structures: DataFrame) -> DataFrame:
    """Descriptor rows whose string is one of ``structures`` (each row once)."""
    return desc.join(structures, "smiles", "left_semi")


def one_descriptor_row(desc: DataFrame) -> DataFrame:
    """One descriptor row per string: the one with the smallest LogP.

    Ties on LogP are broken by the remaining columns so the choice is
    deterministic. The window is partitioned by string; a string occurs at
    most a few times in this table. The result is written and read back, so
    that a join with it reads plain exchanges: adaptive execution can then split
    a string that holds a large share of the other table's rows.
    """
    order = [F.col("LogP").asc_nulls_last()] + [F.col(c).asc_nulls_last()
                                                 for c in desc.columns if c not in ("smiles", "LogP")]
    w = Window.partitionBy("smiles").orderBy(*order)
    return materialize(desc.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"), "descriptor_rows")


def train_test_desc(spark, data_dir):
    return (tables.train(spark, data_dir), tables.test(spark, data_dir),
            tables.descriptors(spark, data_dir))


# Double columns of the descriptor table, in table order (used to state SQL).
DESC_DOUBLES = ["MolWt", "LogP", "TPSA", "BertzCT", "Ipc", "Chi0v", "Chi1v", "Kappa1",
                "Kappa2", "LabuteASA", "BalabanJ"]
# Count columns of the descriptor table, in table order.
DESC_COUNTS = ["NumHDonors", "NumHAcceptors", "NumRotatableBonds", "NumAromaticRings",
               "HeavyAtomCount"]
# All numeric descriptor columns in table order.
DESC_NUMERICS = ["MolWt", "LogP", "TPSA", "NumHDonors", "NumHAcceptors", "NumRotatableBonds",
                 "NumAromaticRings", "HeavyAtomCount", "BertzCT", "Ipc", "Chi0v", "Chi1v",
                 "Kappa1", "Kappa2", "LabuteASA", "BalabanJ"]


# DuckDB ORDER BY that picks one descriptor row per string the way
# ``one_descriptor_row`` does: smallest LogP, then every other column in table order.
SQL_ONE_ROW_ORDER = "LogP NULLS LAST, " + ", ".join(
    f"{c} NULLS LAST" for c in ["MolWt", "TPSA", "NumHDonors", "NumHAcceptors", "NumRotatableBonds",
                                "NumAromaticRings", "HeavyAtomCount", "BertzCT", "Ipc", "Chi0v",
                                "Chi1v", "Kappa1", "Kappa2", "LabuteASA", "BalabanJ"])


def sql_targets_long(table: str = "polymer_train", extra: str = "id") -> str:
    """DuckDB text of the long form (id, target, y) of the five targets, all rows."""
    parts = [f"SELECT {extra}, '{t}' AS target, CAST({t} AS DOUBLE) AS y FROM {table}"
             for t in ("Tg", "FFV", "Tc", "Density", "Rg")]
    return " UNION ALL ".join(parts)
