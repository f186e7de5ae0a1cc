"""Shared inputs of the query entry points: current and parsed berthings, current cargo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.berthings import (ANALYSIS_COLUMNS, current_berthings_projected,
                                          parse_berthings)
from quayside.operators.cargo import current_cargo, with_tons
from quayside.sources.tables import read_table, table_path


def raw_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "berthings")


def raw_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cargo")


# Current berthings already derived in this application, keyed by the table's files.
_CURRENT: dict[tuple, DataFrame] = {}


def forget_current_berthings() -> None:
    """Drop the reused current berthings, so the next report derives them again."""
    _CURRENT.clear()


def table_snapshot(spark: SparkSession, path: str) -> tuple:
    """What tells two states of the table at ``path`` apart: the names of its files, their total
    length, and when the file or folder was last changed. Takes the same few calls however many
    files there are."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (tuple(sorted(spark.read.parquet(path).inputFiles())),
            fs.getContentSummary(jpath).getLength(), fs.getFileStatus(jpath).getModificationTime())


def parsed_current_berthings(spark: SparkSession, tables_dir: str,
                             columns: list[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """Current berthings (one per port call) with parsed timestamps and duration seconds,
    restricted to ``columns`` (the analysis columns by default).

    The selection of current versions is the expensive shared step of most reports; its
    checkpointed result is reused by later reports of the same application as long as the
    berthings table's files are unchanged.
    """
    path = table_path(tables_dir, "berthings")
    key = (spark.sparkContext.applicationId, path, tuple(columns), table_snapshot(spark, path))
    if key not in _CURRENT:
        _CURRENT[key] = parse_berthings(current_berthings_projected(
            raw_berthings(spark, tables_dir), list(columns)))
    return _CURRENT[key]


def current_cargo_tons(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current cargo (one row per ``IDCarga``) with ``IDAtracacao``, parsed ``tons`` and the
    given columns."""
    return with_tons(current_cargo(raw_cargo(spark, tables_dir), "IDAtracacao", "Peso_Liquido",
                                   *columns))
