"""Cargo enrichment kept up to date while cargo and berthing rows stream in, in any order.

Either stream only stores the few columns that enrichment needs, one folder per micro-batch, so a
batch replayed after a restart replaces its own rows. Reading joins both sides as they are then:
cargo that came before its berthing is matched as soon as the berthing is there, and no state
has to be held for the rows that still wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.cargo import enrich_cargo

CARGO_COLUMNS = ["IDAtracacao", "IDCarga", "source_file"]
BERTHING_COLUMNS = ["IDAtracacao", "Data_Inicio_Operacao", "source_file"]


def _store(rows: DataFrame, columns: list[str], folder: str, checkpoint: str):
    """Start storing the waiting rows of one stream."""

    def batch(new: DataFrame, epoch: int) -> None:
        new.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")

    return (rows.select(*columns).writeStream.foreachBatch(batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def maintain_cargo_enrichment(spark: SparkSession, cargo: DataFrame, berthings: DataFrame,
                              log: str, checkpoint: str) -> None:
    """Consume every available cargo and berthing row of the two streams and stop."""
    log, checkpoint = log.rstrip("/"), checkpoint.rstrip("/")
    queries = [_store(cargo, CARGO_COLUMNS, f"{log}/cargo", f"{checkpoint}/cargo"),
               _store(berthings, BERTHING_COLUMNS, f"{log}/berthings", f"{checkpoint}/berthings")]
    for query in queries:
        query.awaitTermination()


def enriched_cargo(spark: SparkSession, log: str) -> DataFrame:
    """All cargo received so far, with the year and month its berthing began to operate."""
    cargo, berthings = (spark.read.parquet(f"{log.rstrip('/')}/{side}").drop("epoch")
                        for side in ("cargo", "berthings"))
    enriched, _ = enrich_cargo(cargo, berthings)
    return enriched.select("IDAtracacao", "IDCarga", "source_year", "Ano_Inicio_Operacao",
                           "Mes_Inicio_Operacao")
