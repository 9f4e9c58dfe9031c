"""Sampling, folds and model invariants on inputs built by the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from polyprism.plans import profiling, relational


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 10, 400)
    z = rng.uniform(0, 1, 400)
    y = np.where(x > 5, 3.0, 0.0) + 0.1 * rng.normal(size=400)
    rows = [(int(i), float(a), float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, z, y))]
    rows += rows[:20]  # repeated rows are separate draws
    return spark.createDataFrame(rows, "id long, x double, z double, label double")


def test_approx_quantiles_rank_error(spark, tiny):
    got = profiling.approx_quantiles(spark, tiny).where(F.col("column") == "MolWt").collect()
    vals = np.sort(np.array([r[0] for r in spark.read.parquet(f"{tiny}/supplied_descriptors.parquet")
                             .select("MolWt").collect() if r[0] is not None and np.isfinite(r[0])]))
    n = len(vals)
    for r in got:
        lo, hi = np.searchsorted(vals, r["value"], "left"), np.searchsorted(vals, r["value"], "right")
        assert lo - 0.001 * n - 1 <= r["q"] * n <= hi + 0.001 * n + 1


def test_approx_distinct_exact_when_small(spark, tiny):
    got = {r[0]: r[1] for r in profiling.approx_distinct_structures(spark, tiny).collect()}
    tr = spark.read.parquet(f"{tiny}/polymer_train.parquet").toPandas()
    exact = tr["SMILES"].dropna().str.strip(" \t\r\n").nunique()
    assert got["polymer_train"] == exact


def test_align_keeps_filtered_rows(spark, tiny):
    out = relational.align_by_key(spark, tiny)
    tr = spark.read.parquet(f"{tiny}/polymer_train.parquet")
    assert out.count() == tr.count()
    assert out.where(F.col("prediction") == 0).count() == 0
