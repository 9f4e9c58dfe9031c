"""Parameter search: seeded trials inside the space, budget handling and the
fold-mean refit, on a small made-up regression table."""

import math

import pytest
from pyspark.sql import functions as F

from polyprism.plans import tuning as T


def test_trials_are_seeded_and_inside_space():
    a = T.sample_trials(T.BOOST_SPACE, 30, 7)
    assert a == T.sample_trials(T.BOOST_SPACE, 30, 7)
    assert a != T.sample_trials(T.BOOST_SPACE, 30, 8)
    for p in a:
        for name, kind, lo, hi in T.BOOST_SPACE:
            assert lo <= p[name] <= hi
            assert isinstance(p[name], int) == (kind == "int")


def test_leaf_limits_map_to_min_rows():
    p = dict(T.PER_TARGET_DEFAULTS, min_rows_per_leaf=5, min_child_weight=7.2)
    assert T.to_boost(p).min_rows == 8
    assert T.to_boost(dict(T.PER_TARGET_DEFAULTS)).min_rows == 20
