"""Continuous ingest of delivered berthing files.

Delivered lines (``path``, ``line_no``, ``line``, ``received_at``) arrive as Parquet files in a
landing folder, whole deliveries at a time. Processed rows are stored partitioned by
``source_year`` and, below it, by delivered file (``file_key``: batch folder and file name),
so a micro-batch rewrites only the partitions of the files it delivers and its work is
proportional to the batch, not to the history. A small manifest records, per file, the
delivery time last stored; a delivery older than the stored one is ignored, a newer one
replaces the file's partition (cleared when the new delivery has no rows). A delivery whose
header cannot be matched replaces nothing and is listed in a table of rejected files. Manifest entries
are written per micro-batch id and partitions are overwritten, so a batch replayed after a
restart leaves the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quayside.operators.berthings import process_berthings
from quayside.sources.deliveries import discover_files, read_berthing_files

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("received_at", T.TimestampNTZType()),
])


def _file_key(batch: str, file_name: str) -> str:
    return f"{batch}/{file_name}"


def _stored_deliveries(spark: SparkSession, manifest: str, before: int) -> dict[str, object]:
    try:
        entries = spark.read.parquet(manifest).where(F.col("epoch") < before)
    except AnalysisException:
        return {}
    return {r["file_key"]: r["received_at"] for r in
            entries.groupBy("file_key").agg(F.max("received_at").alias("received_at"))
            .collect()}


def ingest_batch(spark: SparkSession, batch: DataFrame, epoch: int, processed: str,
                 manifest: str, rejects: str) -> None:
    """Store one micro-batch of delivered lines (see the module description)."""
    files = discover_files(batch).where(F.col("dataset") == "Atracacao").collect()
    stored = _stored_deliveries(spark, manifest, epoch)
    latest: dict[str, tuple] = {}
    for f in files:
        key = _file_key(f["batch"], f["file_name"])
        if key not in latest or (f["received_at"], f["path"]) > latest[key][:2]:
            latest[key] = (f["received_at"], f["path"], f["source_year"])
    winners = {k: v for k, v in latest.items() if k not in stored or v[0] >= stored[k]}
    if not winners:
        return
    paths = [v[1] for v in winners.values()]
    rows, rejected = read_berthing_files(batch.where(F.col("path").isin(paths)))
    bad = {r["path"] for r in rejected.collect()}
    if bad:
        rejected.write.mode("overwrite").parquet(f"{rejects}/epoch={epoch}")
        winners = {k: v for k, v in winners.items() if v[1] not in bad}
    keys = F.concat_ws("/", F.regexp_extract("path", r"^(.*)/[^/]+/[^/]+$", 1), "source_file")
    rows = process_berthings(rows).withColumn("file_key", keys)
    observation = Observation()
    (rows.observe(observation, F.collect_set("file_key").alias("keys"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_year", "file_key").parquet(processed))
    written = set(observation.get.get("keys") or [])
    empty = rows.limit(0).drop("source_year", "file_key")
    for key, (_, _, year) in winners.items():
        if key not in written:
            empty.write.mode("overwrite").parquet(_partition(processed, year, key))
    entries = spark.createDataFrame(
        [(k, v[0], epoch) for k, v in winners.items()],
        "file_key string, received_at timestamp_ntz, epoch long")
    (entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(manifest))


# Characters the partitioned writer escapes in partition values (as %XX, upper-case hex).
_ESCAPED = set(chr(c) for c in range(1, 32)) | set('"#%\'*/:=?\\\x7f{[]^')


def _partition(root: str, year: int, key: str) -> str:
    """The folder the partitioned writer uses for (``year``, ``key``)."""
    value = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in key)
    return f"{root.rstrip('/')}/source_year={year}/file_key={value}"


def ingest_berthing_files(spark: SparkSession, landing: str, output: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file waiting in ``landing`` and stop (an available-now trigger).

    Run it on a schedule or in a loop; progress lives in ``checkpoint``, so a restart
    neither loses nor repeats rows. Processed rows are stored under ``output/processed``.
    """
    processed = f"{output.rstrip('/')}/processed"
    manifest = f"{output.rstrip('/')}/_deliveries"
    rejects = f"{output.rstrip('/')}/_rejected"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        ingest_batch(spark, batch, epoch, processed, manifest, rejects)
        batch.unpersist()

    reader = spark.readStream.schema(FILE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_berthings(spark: SparkSession, output: str) -> DataFrame:
    """The processed rows kept by :func:`ingest_berthing_files`."""
    return (spark.read.option("mergeSchema", "true")
            .parquet(f"{output.rstrip('/')}/processed").drop("file_key"))
