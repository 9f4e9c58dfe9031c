"""Every job that has a ``<JOB>_SQL`` constant is compared with DuckDB running
that SQL over the same tables, on the smallest tables and on the copy with
nulls, repeated rows and repeated keys."""

import importlib
import os
import pkgutil

import pytest

import polyprism.plans
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark


def _pairs():
    out = []
    for m in pkgutil.iter_modules(polyprism.plans.__path__):
        mod = importlib.import_module(f"polyprism.plans.{m.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{m.name}.{fn.__name__}"))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, folder, fn, sql):
    con = duck(folder)
    assert_same(rows_of_spark(fn(spark, folder)), rows_of_duck(con, sql))
