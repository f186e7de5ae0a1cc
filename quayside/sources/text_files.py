"""Delivered files read straight from storage into numbered lines.

``spark.read.text`` splits large files across tasks. Line numbers are recovered without
gathering a file in one task: within a split, consecutive lines get consecutive
``monotonically_increasing_id`` values; a split's first line number is one plus the lines of
the earlier splits of the same file, found with a window over the per-split counts (a handful
of rows per file). The result has the shape of delivered lines: ``path`` relative to the root,
``line_no`` from 1, ``line``, and ``received_at`` (the file's modification time). A UTF-8
byte-order mark at the start of a file is dropped by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def delivered_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Numbered lines of every file below ``root`` whose name matches ``pattern``."""
    base = root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
           .text(base)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").alias("_modified"),
                   F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    prefix = F.regexp_replace(F.col("_file"), r"^.*?" + _escaped(base) + "/", "")
    return (raw.join(offsets, ["_file", "_block"])
            .select(prefix.alias("path"),
                    (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    "line", F.col("_modified").cast("timestamp_ntz").alias("received_at")))


def _escaped(path: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in path.removeprefix("file:"))
