"""Reading the port-traffic tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of one delivery folder: the exports, the reference tables and the warehouse state.
PORT_TABLES = ("berthings", "cargo", "file_lines", "fact_berthings",
               "terminals", "berths", "commodities")

# Reference tables with a fixed number of rows (they do not grow with traffic), so they are
# safe to broadcast to every task.
FIXED_SIZE_TABLES = ("terminals", "berths", "commodities")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet scans prune columns and push filters down by themselves."""
    return spark.read.parquet(table_path(tables_dir, name))
