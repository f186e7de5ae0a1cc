"""From raw documents to training sequences, in five stages.

Each stage takes what the one before kept. The first four return the columns of ``documents``;
the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, language_id, line_dedup, packing, simhash
from quayside.llm.jobs import tokenizer_path
from quayside.session import run_location


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages."""
    return language_id.keep_known_languages(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing is left."""
    cleaned = (line_dedup.remove_repeated_passages(docs)
               .where("removed_lines = 0 OR trim(text) != ''"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(
            F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
            .cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_first_copies(docs, shingle=4, distance=4)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, neighbours together."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", repeated_passages),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_text),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Every stage's result is written and read again, so a
    lost executor never costs more than a part of one stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stored = run_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
