"""Small inline inputs with values worked out by hand or with pandas."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from polyprism.operators import stats
from polyprism.operators.clean import MedianFill, StandardScale, fill_nonfinite, finite_rows

VALUES = [1, 2, 3, 4, 5, 6, 7, 8, 18, 100]


@pytest.fixture(scope="module")
def long_values(spark):
    return spark.createDataFrame([("v", float(x)) for x in VALUES], "target string, y double")


def test_moments_match_pandas(long_values):
    m = stats.moments(long_values, "target", "y").first()
    s = pd.Series(VALUES, dtype=float)
    assert m["mean"] == pytest.approx(15.4)
    assert m["std"] == pytest.approx(30.104263, rel=1e-7)
    assert m["skewness"] == pytest.approx(s.skew(), rel=1e-9)
    assert m["kurtosis"] == pytest.approx(s.kurt(), rel=1e-9)
    assert m["median"] == pytest.approx(5.5)


def test_outlier_counts(long_values):
    iqr = stats.iqr_outlier_counts(long_values, "target", "y").first()
    assert (iqr["q1"], iqr["q3"], iqr["mild"], iqr["extreme"]) == (3.25, 7.75, 1, 1)
    z = stats.zscore_counts(long_values, "target", "y").first()
    assert (z["over2"], z["over3"]) == (1, 0)


def test_constant_group_moments(spark):
    df = spark.createDataFrame([("c", 2.0)] * 5, "target string, y double")
    m = stats.moments(df, "target", "y").first()
    assert m["skewness"] == 0.0 and m["kurtosis"] == 0.0
    z = stats.zscore_counts(df, "target", "y").first()
    assert z["over2"] == 0


def test_median_fill_and_scale(spark):
    df = spark.createDataFrame([(float(x),) for x in VALUES] + [(float("nan"),), (None,)], "x double")
    fill = MedianFill.fit(df, ["x"])
    assert fill.values["x"] == 5.5
    sc = StandardScale.fit(df, ["x"])
    assert sc.stats["x"][1] == pytest.approx(28.559412, rel=1e-7)


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([("v", float(x)) for x in range(11)], "g string, v double")
    h = stats.equal_width_bins(df, "g", "v", 10).orderBy("bin").collect()
    assert [r["n"] for r in h] == [1] * 9 + [2]


@pytest.fixture(scope="module")
def xy(spark):
    return spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (4.0, 4.0), (None, 9.0)],
                                 "x double, y double")


def test_infinite_values_fixture(spark):
    inf = float("inf")
    df = spark.createDataFrame([(0, 1.0, 2.0, 1.0, 1.0), (1, 2.0, 3.0, inf, 2.0), (2, inf, 4.0, 3.0, inf),
                                (3, 4.0, -inf, 4.0, 4.0), (4, 5.0, 6.0, 5.0, 5.0)],
                               "id long, feat1 double, feat2 double, feat3 double, y double")
    feats = ["feat1", "feat2", "feat3"]
    out = finite_rows(fill_nonfinite(df, feats), feats + ["y"]).orderBy("id").collect()
    assert [r["id"] for r in out] == [0, 1, 3, 4]
    assert [(r["feat1"], r["feat2"], r["feat3"]) for r in out] == [(1, 2, 1), (2, 3, 0), (4, 0, 4), (5, 6, 5)]


MOLECULES = [("CCO", 3, 2, 0, 2, 3, 2, 0), ("CC(C)O", 6, 3, 1, 4, 4, 3, 0),
             ("CCCCCCCCCCCCCCCCCC(=O)O", 23, 18, 1, 5, 20, 19, 0), ("c1ccccc1", 8, 6, 0, 2, 6, 6, 1),
             ("CC(C)(C)c1ccc(cc1)O", 19, 10, 3, 6, 11, 11, 1), ("*CC(Cl)*", 8, 3, 1, 5, 5, 4, 0)]


def test_inverse_normal_reference():
    assert statistics.NormalDist().inv_cdf(0.975) == pytest.approx(1.959964, abs=1e-6)
