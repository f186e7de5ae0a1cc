"""Account for every data line of the delivered exports: stored in the warehouse, or why not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.plans.scheduled import is_warehouse_id
from quayside.sources.deliveries import (discover_files, latest_deliveries, read_berthing_files,
                                         read_cargo_files)

# Each dataset's reader and key.
KEYS = {"Atracacao": (read_berthing_files, "IDAtracacao"), "Carga": (read_cargo_files, "IDCarga")}


def line_fates(file_lines: DataFrame, warehouse: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """How many delivered data lines met which fate, and where the warehouse tables disagree.

    The fate of a line is the first that applies: ``superseded`` (its file was delivered again),
    ``bad_id`` (no id that the warehouse can hold, or a header that names none),
    ``no_berthing_file`` (cargo of a year without any berthing export), ``repeated`` (another line
    counts for the same id) or ``stored``. Per id, a line of the latest file year counts. Returns
    (``dataset``, ``source_year``, ``fate``, ``n_lines``) and the ids that only the ``lines`` or
    only the ``warehouse`` table of a ``dataset`` has (``id``, ``found_in``).
    """
    files = discover_files(file_lines).checkpoint()
    latest = latest_deliveries(files).select("path", F.lit(True).alias("latest"))
    data = (file_lines.where((F.col("line_no") > 1) & (F.col("line") != "")).groupBy("path").count()
            .join(files, "path").join(latest, "path", "left")
            .groupBy("dataset", "source_year")
            .agg(F.sum("count").alias("lines"), F.sum(F.when(F.col("latest"), F.col("count"))).alias("read")))
    berthing_years = files.where("dataset = 'Atracacao'").select("source_year").distinct()
    counts, differences = [], []
    for dataset, (reader, key) in KEYS.items():
        # The lines are parsed once; every count follows from the lines per id and file year.
        valid = (reader(file_lines, files)[0].where(is_warehouse_id(key))
                 .groupBy(F.col(key).alias("id"), "source_year").agg(F.count("*").alias("n")).checkpoint())
        used = valid.join(berthing_years, "source_year", "left_semi")
        stored = used.groupBy("id").agg(F.max("source_year").alias("source_year"),
                                        F.lit(1).alias("n")).checkpoint()
        for part, name in ((valid, "valid"), (used, "used"), (stored, "stored")):
            counts.append(part.groupBy(F.lit(dataset).alias("dataset"), "source_year").agg(
                F.sum("n").alias("n")).withColumn("name", F.lit(name)))
        held = warehouse[dataset].select(F.col(key).cast("long").alias("id"))
        for one, other, place in ((stored, held, "lines"), (held, stored, "warehouse")):
            differences.append(one.join(other, "id", "left_anti").select(
                F.lit(dataset).alias("dataset"), "id", F.lit(place).alias("found_in")))
    # A few rows per dataset and year from here on.
    known = (reduce(DataFrame.unionByName, counts).groupBy("dataset", "source_year")
             .pivot("name", ["valid", "used", "stored"]).agg(F.sum("n")))
    steps = ["lines", "read", "valid", "used", "stored"]
    fates = ["superseded", "bad_id", "no_berthing_file", "repeated", "stored"]
    left = data.join(known, ["dataset", "source_year"], "left").na.fill(0, steps).withColumn("none", F.lit(0))
    lost = [F.struct(F.lit(fate).alias("fate"), (F.col(a) - F.col(b)).alias("n_lines"))
            for fate, a, b in zip(fates, steps, [*steps[1:], "none"])]
    return (left.select("dataset", "source_year", F.explode(F.array(*lost)).alias("f"))
            .select("dataset", "source_year", "f.*").where("n_lines > 0"),
            reduce(DataFrame.unionByName, differences))
