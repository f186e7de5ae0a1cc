"""quayside: port-traffic analytics on Apache Spark.

Berthings (port calls) and cargo lines arrive as yearly ``;``-separated exports. This package
parses them, resolves repeated and revised export rows, derives the six port-call durations,
dates cargo by the start of its berthing's operation, publishes partitioned Parquet, loads
validated fact tables and reports monthly traffic. Every operation is a function from
DataFrames to DataFrames, so Spark plans and distributes the whole job.

Layout:

- ``functions``: column expressions (timestamps, durations, text, weights).
- ``sources``: readers for tables, delivered export files, loader CSV files and archives.
- ``operators``: table-level transformations and reports.
- ``plans``: end-to-end batch jobs that write outputs (refresh, publish, warehouse load).
- ``streaming``: Structured Streaming versions of ingest and maintained counts.
- ``jobs``: one entry function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
