"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "class_catalog",
    "model_versions",
    "image_files",
    "upload_results",
    "scorer_responses",
    "documents",
)


def duckdb_rows(tables: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, sql_rows, label: str = "") -> None:
    a, b = normalised(spark_rows), normalised(sql_rows)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} SQL rows"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{label}: width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(v)), f"{label}: {x} vs {y}"
            else:
                assert u == v, f"{label}: {x} vs {y}"
