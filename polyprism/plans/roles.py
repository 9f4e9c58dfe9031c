"""Column-role detection from names and types, under three rule modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructType

from ..sources import tables

# Name hints, matched as substrings of the lower-cased column name.
STRUCTURE_HINTS_FIRST = ["smiles", "molecule"]
TARGET_HINTS_FIRST = ["target", "property", "value", "y", "label"]
STRUCTURE_HINTS_ALL = ["smiles", "molecule", "structure", "mol", "compound"]
TARGET_HINTS_ALL = ["target", "property", "value", "y", "label", "measurement"]


def _has(name: str, hints) -> bool:
    low = name.lower()
    return any(h in low for h in hints)


def roles(schema: StructType, mode: str) -> tuple[list[str], list[str]]:
    """(structure columns, target columns) of a schema under ``mode``.

    first: the first name-matching structure column, else the first string
    column; the first name-matching target column of any type, else the last
    numeric column. all: every name-matching structure column and every
    name-matching numeric target column. exclusion: ``SMILES`` if present,
    and every column except ``id`` and ``SMILES``.
    """
    fields = schema.fields
    names = [f.name for f in fields]
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    strings = [f.name for f in fields if isinstance(f.dataType, StringType)]
    if mode == "first":
        s = next((n for n in names if _has(n, STRUCTURE_HINTS_FIRST)), None) or \
            (strings[0] if strings else None)
        t = next((n for n in names if _has(n, TARGET_HINTS_FIRST)), None) or \
            (numeric[-1] if numeric else None)
        return ([s] if s else []), ([t] if t else [])
    if mode == "all":
        return ([n for n in names if _has(n, STRUCTURE_HINTS_ALL)],
                [n for n in numeric if _has(n, TARGET_HINTS_ALL)])
    if mode == "exclusion":
        return (["SMILES"] if "SMILES" in names else [],
                [n for n in names if n not in ("id", "SMILES")])
    raise ValueError(f"unknown mode {mode!r}")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure and target columns of each input table under each rule mode."""
    rows = []
    for name in ["polymer_train", "polymer_test", "extra_labels"]:
        schema = tables.read_table(spark, data_dir, name).schema
        for mode in ["first", "all", "exclusion"]:
            s, t = roles(schema, mode)
            rows.append((name, mode, s, t))
    return spark.createDataFrame(
        rows, "table_name string, mode string, structure_columns array<string>, "
              "target_columns array<string>")
