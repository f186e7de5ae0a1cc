"""Monthly berthing counts per locality maintained from a stream of export rows.

Rows arrive in any order, including late rows and revisions. A streaming aggregation keeps the
winning version of each port call (the same rule as ``current_berthings``) and hands on the calls
whose winner changed. These are stored, one folder per micro-batch, so a batch replayed after a
restart replaces its own rows. Counting takes the newest stored version of each call: a revision
that moves a call moves its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import file_year
from quayside.functions.timestamps import parse_export_timestamp


def current_versions(rows: DataFrame) -> DataFrame:
    """Per port call, where and when its best version so far was berthed (streaming or batch).

    Versions compare by file year, unberthing time, unberthing text and then all columns as
    text, NULL lowest."""
    berthed = parse_export_timestamp("Data_Atracacao")
    version = F.struct(
        file_year("source_file").alias("file_year"),
        parse_export_timestamp("Data_Desatracacao").alias("unberthed"), "Data_Desatracacao",
        F.struct(*[F.col(c).cast("string").alias(c) for c in rows.columns]).alias("row"),
        F.year(berthed).alias("Ano"), F.month(berthed).alias("Mes"))
    return (rows.groupBy("IDAtracacao").agg(F.max(version).alias("v"))
            .select("IDAtracacao", F.col("v.row.Localidade").alias("Localidade"), "v.Ano", "v.Mes"))


def maintain_monthly_counts(spark: SparkSession, source: DataFrame, versions: str,
                            checkpoint: str) -> None:
    """Consume every available row of the streaming ``source`` and stop.

    ``versions`` gets the calls whose current version changed; state and progress live in
    ``checkpoint``.
    """
    def handle(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{versions.rstrip('/')}/epoch={epoch}")

    query = (current_versions(source).writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def monthly_counts(spark: SparkSession, versions: str) -> DataFrame:
    """One row per locality, year and month with calls, from the newest version of each call."""
    newest = (spark.read.parquet(versions).groupBy("IDAtracacao")
              .agg(F.max(F.struct("epoch", "Localidade", "Ano", "Mes")).alias("v"))
              .select("v.Localidade", "v.Ano", "v.Mes"))
    return (newest.where("Localidade IS NOT NULL AND Ano IS NOT NULL")
            .groupBy("Localidade", "Ano", "Mes").agg(F.count(F.lit(1)).alias("Numero_Atracoes")))


def berthing_stream(spark: SparkSession, landing: str, schema: T.StructType | str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Export rows arriving as Parquet files in ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)
