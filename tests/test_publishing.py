from __future__ import annotations

import os

from quayside.jobs import publishing as jobs
from quayside.sources.tables import read_table

import golden


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_named_files_are_single_files(spark, sf01, scratch):
    rows = jobs.export_named_files(spark, sf01).collect()
    assert {(r.dataset, r.source_year) for r in rows} >= {("Atracacao", 2021), ("Carga", 2023)}
    for r in rows:
        assert r.relative_path == f"{r.source_year}{r.dataset}/{r.source_year}{r.dataset}_data.parquet"


def _with_header_only(lines, path, header):
    """The lines, and one more delivery of a file that has only a header (made up)."""
    return lines.unionByName(lines.sparkSession.createDataFrame(
        [(path, 1, header)], "path string, line_no bigint, line string").selectExpr(
            "*", "timestamp_ntz'2030-01-01 00:00:00' AS received_at"))
