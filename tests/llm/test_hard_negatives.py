"""Hard negatives against a search of all rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from polyprism.llm import hard_negatives as hn


def plain(rows, asks, positives=5, negatives=10, low=30, high=90):
    rows = [r for r in rows if None not in r and len(r[2]) and None not in r[2]]
    out = set()
    for i, label, v in rows:
        if not asks(i):
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            below = [s for s in scores if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(below, 1)}
    return out


def made_up(n, clusters):
    """Vectors around a few centres, with copies, odd lengths and missing parts, made up for the test."""
    rng = np.random.default_rng(n)
    centres = rng.normal(0, 90, (clusters, 6))
    rows = [(int(i), int(rng.integers(4)), np.round(centres[i % clusters] + rng.normal(0, 9, 6)).astype(int).tolist())
            for i in rng.permutation(n)]
    rows += [(n + i, i % 3, rows[0][2]) for i in range(60)]
    return rows + [(5000, None, [1] * 6), (5001, 1, None), (5002, 1, []), (5003, 1, [1, None, 1, 1, 1, 1]),
                   (5010, 1, [3, 4]), (5011, 1, [3, 3]), (5012, 2, [2, 2]), (5020, 2, [0] * 6)]


@pytest.mark.parametrize("clusters", [1, 40])
def test_equal_to_a_search_of_all_rows(spark, monkeypatch, clusters):
    monkeypatch.setattr(hn, "PACK", 25)
    rows = made_up(700, clusters)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<long>, window string")
    got = hn.hard_negatives(docs, F.col("id") % 10 == 0).collect()
    want = plain(rows, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_zone_maps_spare_blocks():
    rng = np.random.default_rng(3)
    near, far = rng.integers(90, 99, (50, 4)), rng.integers(1, 9, (50, 4))
    zone = lambda v: {"lows": v.min(0), "highs": v.max(0), "labels": np.array([1]), "counts": np.array([50])}
    w = hn.Windows(near[:1], np.array([0]), np.array([1]), np.array([0]), np.array([4 * 90 * 90]), np.array([10**9]), True, 5)
    assert w.needed(zone(near)).all() and not w.needed(zone(far)).any()


def test_curve_visits_neighbours():
    side = 8
    cells = np.array(list(itertools.product(range(side), repeat=3)))
    key = hn.hilbert_key(cells, int(math.log2(side)))
    assert sorted(key) == list(range(side ** 3))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_large_components():
    a, b = np.array([[3 * 10**8, 1]]), np.array([[4 * 10**8 + 1, 7]])
    assert hn._products(a, b)[0, 0] == 3 * 10**8 * (4 * 10**8 + 1) + 7
    with pytest.raises(OverflowError):
        hn._products(a * 10**4, b * 10**4)


def test_embeddings(spark, tmp_path):
    rng = np.random.default_rng(8)
    v = rng.normal(0, 0.3, (300, 5)) + 0.5
    rows = [(i, int(rng.integers(10)), x) for i, x in enumerate(v.tolist())]
    rows += [(400, 1, None), (401, None, [0.5] * 5), (402, 1, [float("nan")] * 5), (403, 2, [float("inf")] + [0.0] * 4),
             (404, 2, [None] + [0.0] * 4)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * c) for c in x]) for i, label, x in rows[:300]]
    assert {tuple(r) for r in hn.embedding_hard_negatives(spark, str(tmp_path)).collect()} == plain(whole, lambda i: i % 100 == 0)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hn.hard_negatives(docs, F.lit(True)).collect() == []
