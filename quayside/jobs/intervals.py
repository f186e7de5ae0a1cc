"""Entry points of the berth and terminal interval analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.common import parsed_current_berthings
from quayside.operators import intervals as ops
from quayside.operators.berth_capacity import serve_arrivals
from quayside.sources.tables import read_table


def berth_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly occupied time and utilisation of each berth."""
    return ops.berth_occupancy(parsed_current_berthings(spark, tables_dir))


def berth_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of calls recorded at the same berth at the same time."""
    return ops.berth_overlaps(parsed_current_berthings(spark, tables_dir))


def max_concurrent_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak number of vessels at berth per terminal and day."""
    return ops.max_concurrent_vessels(parsed_current_berthings(spark, tables_dir))


def waiting_queue_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels already waiting at the terminal when each vessel arrives."""
    return ops.waiting_queue_at_arrival(parsed_current_berthings(spark, tables_dir))


def berth_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle periods of six hours or more between calls at each berth."""
    return ops.berth_idle_gaps(parsed_current_berthings(spark, tables_dir))


def berth_capacity_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits per terminal as recorded, served first come first served, and with one berth more."""
    return serve_arrivals(parsed_current_berthings(spark, tables_dir),
                          read_table(spark, tables_dir, "berths"))
