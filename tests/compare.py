"""Compare a Spark DataFrame with the result of DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["polymer_train", "polymer_test", "extra_labels", "supplied_descriptors",
          "upload_files"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        if math.isinf(v):
            return ("2inf", v > 0)
        return ("3num", float(f"{v:.6g}"))
    if isinstance(v, bool):
        return ("4bool", v)
    if isinstance(v, int):
        return ("3num", float(v))
    if isinstance(v, (list, tuple)):
        return ("5list", tuple(_canon(x) for x in v))
    return ("6str", str(v))


def _close(a, b, rtol=1e-6, atol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    return [tuple(list(v) if isinstance(v, list) else v for v in r) for r in res.fetchall()]


def assert_same(spark_rows, duck_rows, rtol=1e-6):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=lambda r: tuple(_canon(v) for v in r))
    b = sorted(duck_rows, key=lambda r: tuple(_canon(v) for v in r))
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), (x, y)
        assert all(_close(u, v, rtol) for u, v in zip(x, y)), f"row {i}: {x} != {y}"
