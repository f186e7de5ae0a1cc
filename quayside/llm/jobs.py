"""Entry points: each reads its tables from a folder and returns one DataFrame.

They run the operators of this package with the settings used in production and derive short
digests from their outputs, so that results can be compared without moving texts or token ids.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (decontamination, language_id, line_dedup, manifest, mixing, packing,
                          sharding, simhash, url_filter, vector_search, web_archive, whitening)
from quayside.session import run_location

SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"

# Words may stand this many places off in a proximity match with a benchmark item.
NEAR_WORDS = 2

# The mix: weights of the sources in order of name, the words it takes as a share of all, and how
# often it may take a document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_REPEATS = 2

# Components kept when vectors are whitened, and what is added to their codes to keep them positive.
COMPONENTS = 32
CODE_OFFSET = 1_000_000

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-by-word tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with their place in the shard."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
        .alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(documents, SHARDS, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    packed = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back gives."""
    archives = run_location(spark, "archives")
    web_archive.write_archives(_table(spark, tables_dir, "pages"), archives)
    return web_archive.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds, word for word or nearly."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
        slop=NEAR_WORDS)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, by whole-number inner product."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)
                       | (F.abs(x) == float("inf")))
    codes = (_table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("codes")))
    return vector_search.nearest(codes, "vec_id % 20 = 0", k=20)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = language_id.learn_languages(documents.where(~F.col("held_out")))
    return language_id.identify(documents.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that an earlier one has, with the lines removed."""
    return line_dedup.remove_repeated_passages(
        _table(spark, tables_dir, "documents").select("doc_id", "text"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that fits every page's address, and whether it lets the page in."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"),
                                 rules).select("page_id", "host", "path", "rule", "verdict")


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaf and proof of every document in a manifest, and whether a copy still fits it.

    In the copy, every second document has lost its line feeds."""
    documents = _table(spark, tables_dir, "documents")
    lossy = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                   F.translate("text", "\n", "")).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    proofs = manifest.build_manifest(documents, manifest.leaf_digest(*fields, "text"),
                                     manifest.leaf_digest(*fields, lossy))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.translate("proof", "*,", ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of half as many words again as there are."""
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", F.array("source").alias("sources"), F.coalesce(F.regexp_count(
            "text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")).checkpoint()
    sizes = dict(documents.groupBy(F.col("sources")[0]).agg(F.sum("size")).collect())
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, name in enumerate(names)}
    targets = mixing.share_out(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_REPEATS)
    known = spark.createDataFrame([(name, sizes[name], targets[name]) for name in names],
                                  "source string, source_size long, target double")
    mixed = mixing.mix(documents, targets, MIX_REPEATS)
    return (mixed.join(F.broadcast(known), F.col("sources")[0].eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of every vector, with figures that tell how good the fit is."""
    codes = whitening.usable_vectors(_table(spark, tables_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + CODE_OFFSET)
        .alias("vector")).checkpoint()
    model = whitening.fit_whitening(codes, components=COMPONENTS)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    count, sums = model.moments.count, [int(x) for x in model.moments.sums]
    # Exact in 38 digits; null if it does not fit into 64 bits.
    apart = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, s: (x * count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                            lambda total, x: (total + x * x).cast("decimal(38,0)")).try_cast("long")
    rows = whitening.whiten(codes.withColumn("deviation", deviation), model).checkpoint()
    check = whitening.moments(rows, "whitened").covariance
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("i")].alias("explained"),
                    F.lit(float(abs(check - np.eye(len(check))).max(initial=0))).alias("identity_error")))
