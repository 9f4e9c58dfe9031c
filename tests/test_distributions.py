"""The built-in normal quantile expression against Python's own inverse CDF."""

import statistics

from polyprism.functions.distributions import normal_quantile


def test_normal_quantile_matches_python(spark):
    ps = [1e-300, 1e-20, 1e-6, 0.001, 0.02425, 0.07, 0.075, 0.0751, 0.3, 0.5, 0.7, 0.9249,
          0.975, 0.999999, 1 - 1e-12]
    rows = spark.createDataFrame([(p,) for p in ps], "p double").select(
        "p", normal_quantile("p").alias("z")).collect()
    nd = statistics.NormalDist()
    for r in rows:
        want = nd.inv_cdf(r["p"])
        assert abs(r["z"] - want) <= 1e-12 * max(1.0, abs(want)), (r["p"], r["z"], want)


def test_normal_quantile_outside_unit_interval_is_null(spark):
    rows = spark.createDataFrame([(0.0,), (1.0,), (-0.5,), (None,), (float("nan"),)], "p double") \
        .select(normal_quantile("p").alias("z")).collect()
    assert all(r["z"] is None for r in rows)
