"""Keep the monthly berthing figures current as export files arrive, and log every change.

A newly delivered file replaces the earlier delivery of its folder and name. For the port calls in
either, the row that counted before is taken out of its month and the row that counts now is put
in. These signed changes, added up per month, are the log; the figures are its last entries. Calls
in no new or replaced file are not read.

Every step is published as one version (see :mod:`quayside.plans.versions`), so a step that was
stopped leaves no trace and is done again by the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.berthings import current_berthings, parse_berthings, version_order
from quayside.operators.sql_views import BERTHING_EXPORT_COLUMNS
from quayside.plans.versions import publish, published_versions
from quayside.sources.deliveries import discover_files, read_berthing_files, with_columns

GROUP = ["Localidade", "Ano", "Mes"]

# What is counted per group: calls, their known waits, and the seconds of these.
FIGURES = {"n": "1L", "waits": "IF(TEsperaAtracacao_s IS NULL, 0L, 1L)",
           "seconds": "coalesce(TEsperaAtracacao_s, 0L)"}

# Stored calls are spread over so many folders by id; a step reads those of the ids it touches.
PARTS = 64

FILES = "number long, path string, batch string, file_name string"
LOG = "number long, path string, Localidade string, Ano int, Mes int, " + ", ".join(
    f"{name}_before long, {name}_after long" for name in FIGURES)


def _stored(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    folders = published_versions(spark, location).values()
    tables = [spark.read.parquet(f"{folder}/{name}") for folder in folders]
    return reduce(DataFrame.unionByName, tables) if tables else None


def _new_files(spark: SparkSession, file_lines: DataFrame, known: DataFrame) -> DataFrame:
    """Berthing files not seen yet, numbered on from the known ones in order of arrival."""
    last = known.agg(F.max("number")).first()[0] or 0
    order = Window.orderBy("received_at", "path")  # one row per delivered file
    return (discover_files(file_lines).where("dataset = 'Atracacao'").join(known, "path", "left_anti")
            .withColumn("number", (F.row_number().over(order) + last).cast("long")))


def _calls(file_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Of every call in the given files, the row that would count if its file were the only one."""
    each = files.withColumn("batch", F.col("path"))  # every delivery, not only the latest
    rows, _ = read_berthing_files(file_lines, each)
    rows = with_columns(rows, [*BERTHING_EXPORT_COLUMNS, "path"], {"IDAtracacao": "bigint"})
    best = current_berthings(rows.where("IDAtracacao IS NOT NULL"), "IDAtracacao", "path")
    rank = version_order(best.select(BERTHING_EXPORT_COLUMNS))
    berthed = F.col("Data_Atracacao")
    return (parse_berthings(best.withColumn("rank", rank))
            .select("IDAtracacao", "path", "rank", "Localidade", F.year(berthed).alias("Ano"),
                    F.month(berthed).alias("Mes"), "TEsperaAtracacao_s",
                    F.pmod(F.xxhash64("IDAtracacao"), F.lit(PARTS)).alias("part")))


def _changes(versions: DataFrame, first: int) -> DataFrame:
    """For every call and arrival from number ``first`` on that touches it: the version that
    counted ``before`` and ``after``.

    A call has at most one version per file."""
    held = versions.groupBy("IDAtracacao").agg(F.collect_list(F.struct(
        "rank", *GROUP, "TEsperaAtracacao_s", "number", "until")).alias("held"))

    def counting(number: Column) -> Column:
        return F.array_max(F.filter("held", lambda v: (v["number"] <= number) & (
            v["until"].isNull() | (v["until"] > number))))

    numbers = F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.transform("held", lambda v: F.array(v["number"], v["until"]))),
        lambda n: n >= first)))
    states = held.select("held", numbers.alias("numbers")).select("numbers", F.transform(
        F.concat(F.array(F.lit(first - 1).cast("long")), "numbers"), counting).alias("states"))
    return (states.select("states", F.posexplode("numbers").alias("i", "number"))
            .select("number", F.col("states")[F.col("i")].alias("before"),
                    F.col("states")[F.col("i") + 1].alias("after")))


def apply_deliveries(spark: SparkSession, file_lines: DataFrame, location: str) -> int:
    """Take in all berthing files that have arrived since the last step, in order of arrival.

    Stores the new files' calls and one log row per file and group (``Localidade``, ``Ano``,
    ``Mes``) whose figures it changed. Returns how many files were new.
    """
    known, stored = _stored(spark, location, "files"), _stored(spark, location, "calls")
    known = spark.createDataFrame([], FILES) if known is None else known
    new = _new_files(spark, file_lines, known).checkpoint()
    numbers = new.agg(F.min("number"), F.count("*")).first()
    if not numbers[1]:
        return 0
    first = numbers[0]
    slot = Window.partitionBy("batch", "file_name").orderBy("number")
    columns = [f.split()[0] for f in FILES.split(", ")]
    spans = (known.select(columns).unionByName(new.select(columns))
             .withColumn("until", F.lead("number").over(slot)).select("path", "number", "until"))

    def write(folder: str) -> None:
        new.select(columns).write.parquet(f"{folder}/files")
        _calls(file_lines, new).write.partitionBy("part").parquet(f"{folder}/calls")
        calls = spark.read.parquet(f"{folder}/calls")
        if stored is not None:
            replaced = spans.where((F.col("number") < first) & (F.col("until") >= first))
            touched = (stored.join(replaced, "path", "left_semi").select("IDAtracacao", "part")
                       .unionByName(calls.select("IDAtracacao", "part")).distinct().checkpoint())
            parts = [r.part for r in touched.select("part").distinct().collect()]
            calls = calls.unionByName(stored.where(F.col("part").isin(parts))
                                      .join(touched.select("IDAtracacao"), "IDAtracacao", "left_semi"))
        _log(spark, _changes(calls.join(spans, "path"), first), location) \
            .join(new.select("number", "path"), "number").write.parquet(f"{folder}/log")

    publish(spark, location, write)
    return numbers[1]


def _log(spark: SparkSession, changes: DataFrame, location: str) -> DataFrame:
    """Changes of calls added up to figures per arrival and group, before and after."""
    counted = [*GROUP, "TEsperaAtracacao_s"]
    signed = [changes.where(f"{side} IS NOT NULL")
              .select("number", F.lit(sign).alias("sign"), *[f"{side}.{c}" for c in counted])
              .select("number", *GROUP, *[(F.expr(value) * F.col("sign")).alias(name)
                                          for name, value in FIGURES.items()])
              for side, sign in (("before", -1), ("after", 1))]
    sums = (signed[0].unionByName(signed[1]).where("Localidade IS NOT NULL AND Ano IS NOT NULL")
            .groupBy("number", *GROUP).agg(*[F.sum(name).alias(name) for name in FIGURES])
            .where(" OR ".join(f"{name} != 0" for name in FIGURES)))
    log = _stored(spark, location, "log")
    log = spark.createDataFrame([], LOG) if log is None else log
    last = log.groupBy(*GROUP).agg(*[F.max_by(f"{name}_after", "number").alias(f"{name}_last")
                                     for name in FIGURES])
    upto = Window.partitionBy(*GROUP).orderBy("number")
    after = {name: F.coalesce(f"{name}_last", F.lit(0)) + F.sum(name).over(upto) for name in FIGURES}
    return sums.join(last, GROUP, "left").select(
        "number", *GROUP, *[(after[name] - F.col(name)).alias(f"{name}_before") for name in FIGURES],
        *[after[name].alias(f"{name}_after") for name in FIGURES])


def change_log(spark: SparkSession, location: str) -> DataFrame:
    """Every change so far: the file that brought it, the group, and its calls and mean wait in
    seconds before and after."""
    return _stored(spark, location, "log").select(
        "path", *GROUP, "n_before", "n_after", *[
            F.try_divide(f"seconds_{side}", f"waits_{side}").alias(f"wait_{side}")
            for side in ("before", "after")])


def monthly_figures(spark: SparkSession, location: str) -> DataFrame:
    """The figures as of the last step: calls and mean wait in seconds per group."""
    last = (_stored(spark, location, "log").groupBy(*GROUP)
            .agg(F.max_by(F.struct("n_after", "waits_after", "seconds_after"), "number").alias("f")))
    return last.where("f.n_after > 0").select(
        *GROUP, F.col("f.n_after").alias("n"),
        F.try_divide("f.seconds_after", "f.waits_after").alias("wait"))
