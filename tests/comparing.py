"""Comparing query results with those of SQL over the same tables."""

from __future__ import annotations

import math

import duckdb

from quayside.sources.tables import PORT_TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the port tables registered as views under their names."""
    con = duckdb.connect()
    for name in PORT_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, expected_rows):
    got = normalise(spark_rows)
    want = normalise(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _equal(g, w), f"{g} != {w}"
