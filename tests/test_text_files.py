"""Reading delivered files from storage gives back exactly the lines written."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quayside.sources.deliveries import read_berthing_files
from quayside.sources.tables import read_table
from quayside.sources.text_files import delivered_lines


def test_files_round_trip_with_line_numbers(spark, sf01, scratch):
    lines = read_table(spark, sf01, "file_lines")
    root = os.path.join(scratch, "delivered")
    by_path = {}
    for r in lines.collect():
        by_path.setdefault(r.path, {})[r.line_no] = r.line
    for path, numbered in by_path.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(numbered[n] + "\n" for n in sorted(numbered)))
    # small split size so that files span several tasks
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = delivered_lines(spark, root).select("path", "line_no", "line")
        # the text reader drops a byte-order mark at the start of a file
        want = lines.select("path", "line_no",
                            F.regexp_replace("line", "^\ufeff", "").alias("line"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        rows, _ = read_berthing_files(delivered_lines(spark, root))
        assert rows.count() > 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
