"""Berthing (port call) rows: current versions, parsed timestamps and the six durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import file_year
from quayside.functions.timestamps import (elapsed_seconds, format_duration,
                                           parse_duration, parse_export_timestamp)
from quayside.session import run_location

# The five export timestamps of a port call, in the order the events happen.
TIMESTAMP_COLUMNS = ["Data_Chegada", "Data_Atracacao", "Data_Inicio_Operacao",
                     "Data_Termino_Operacao", "Data_Desatracacao"]

# The six port-call durations as the exports define them: (column, earlier event, later
# event). Names do not always describe the pair: TEsperaInicioOp and TEsperaDesatracacao start
# at arrival, and TEstadia runs from berthing to the end of operation.
DURATIONS = [
    ("TEsperaAtracacao", "Data_Chegada", "Data_Atracacao"),
    ("TEsperaInicioOp", "Data_Chegada", "Data_Inicio_Operacao"),
    ("TOperacao", "Data_Inicio_Operacao", "Data_Termino_Operacao"),
    ("TEsperaDesatracacao", "Data_Chegada", "Data_Desatracacao"),
    ("TAtracado", "Data_Atracacao", "Data_Desatracacao"),
    ("TEstadia", "Data_Atracacao", "Data_Termino_Operacao"),
]

DURATION_NAMES = [name for name, _, _ in DURATIONS]


def seconds_column(name: str) -> str:
    """Name of the column holding a duration in seconds."""
    return f"{name}_s"


def with_source_year(df: DataFrame) -> DataFrame:
    """Add ``source_year``, the year in the export file name, when it is not there yet."""
    if "source_year" in df.columns or "source_file" not in df.columns:
        return df
    return df.withColumn("source_year", file_year("source_file"))


# Columns the analytics read from current berthings. Choosing versions on these alone keeps
# the long descriptive texts out of the scan and the shuffles.
ANALYSIS_COLUMNS = ["IDAtracacao", "source_file", "CDTUP", "IDBerco", "Localidade", "UF",
                    "Regiao_Geografica", "Tipo_de_Navegacao_da_Atracacao", "No_do_IMO",
                    *TIMESTAMP_COLUMNS]


def _version_key() -> Column:
    return F.struct(file_year("source_file").alias("k_year"),
                    parse_export_timestamp("Data_Desatracacao").alias("k_unberthed"),
                    F.col("Data_Desatracacao").alias("k_unberthed_text"))


def current_berthings_projected(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Current berthings restricted to ``columns``, reading only those columns where possible.

    Versions are ranked by file year, parsed unberthing time and unberthing text. When the
    distinct projections of an id that share its best rank agree, the winner's projected
    values are known without looking at other columns. The per-id winners are checkpointed
    to the shared checkpoint folder, and the ids whose best-ranked versions differ in the
    projected columns are counted there. Only when such ids exist is the whole table read
    again, for those ids alone, to apply the whole-row rule of :func:`current_berthings`. These
    ids are stored first, so the planner knows their size and joins them accordingly. The result
    equals ``current_berthings(raw).select(columns)``.
    """
    spark, ties = raw.sparkSession, run_location(raw.sparkSession, "tied-calls")
    needed = list(dict.fromkeys(["IDAtracacao", "source_file", "Data_Desatracacao", *columns]))
    projections = raw.select(*needed).distinct()
    by_rank = (projections.groupBy("IDAtracacao", _version_key().alias("k"))
               .agg(F.count(F.lit(1)).alias("n_proj"), F.max(F.struct(*needed)).alias("row")))
    top = (by_rank.groupBy("IDAtracacao")
           .agg(F.max(F.struct("k", "n_proj", "row")).alias("top"))
           .select("IDAtracacao", F.col("top.n_proj").alias("n_proj"),
                   F.col("top.row").alias("row"))
           .checkpoint())
    settled = top.where(F.col("n_proj") == 1).select(
        *[F.col("row")[c].alias(c) for c in needed])
    unsettled = top.where(F.col("n_proj") > 1).select("IDAtracacao")
    if unsettled.isEmpty():
        return settled.select(*columns)
    unsettled.write.parquet(ties)
    ids = spark.read.parquet(ties)
    resolved = current_berthings(raw.join(ids, "IDAtracacao", "left_semi"))
    return settled.unionByName(resolved.select(*needed)).select(*columns)


def version_order(rows: DataFrame) -> Column:
    """A struct that is greatest for the row that counts among the versions of a port call."""
    others = [c for c, kind in rows.dtypes if kind != "string"]
    return F.struct(
        file_year("source_file").alias("k_year"),
        parse_export_timestamp("Data_Desatracacao").alias("k_unberthed"),
        F.col("Data_Desatracacao").alias("k_unberthed_text"),
        # Text columns are compared as they are and travel once; the others follow in their type.
        *[F.col(c).cast("string").alias(f"text_{c}") for c in rows.columns], *others)


def current_berthings(raw: DataFrame, *keys: str) -> DataFrame:
    """One current row per port call (or per ``keys``) from export rows with repeats, late rows
    and revisions.

    Among an id's rows the winner has the greatest file year, then the latest parsed
    ``Data_Desatracacao`` (NULL lowest), then the greatest ``Data_Desatracacao`` text, then the
    greatest row compared column by column as text (NULL lowest). The winner keeps its raw
    columns; ``n_rows`` counts the id's rows and ``n_versions`` its distinct rows.

    Plan: exact repeats collapse first (hash grouping on all columns, partially aggregated
    before the shuffle), then one grouping by id picks the maximum ordering struct. Both steps
    combine map-side, so an id holding a large share of the rows does not land whole in one
    task.
    """
    cols = raw.columns
    others = [c for c, kind in raw.dtypes if kind != "string"]
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order_key = version_order(raw)
    best = (distinct_rows.groupBy(*(keys or ["IDAtracacao"]))
            .agg(F.max(order_key).alias("_best"),
                 F.sum("_copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions")))
    return best.select(*[F.col("_best")[c if c in others else f"text_{c}"].alias(c) for c in cols],
                       "n_rows", "n_versions")


def parse_berthings(raw: DataFrame) -> DataFrame:
    """Parse the timestamps present and add ``source_year`` and duration seconds.

    Each timestamp column present is replaced by its parsed ``TIMESTAMP_NTZ``. A duration is
    added as ``<name>_s`` (BIGINT) only when both its events are present, so exports lacking a
    column simply lack the durations that need it. No row is dropped.
    """
    present = set(raw.columns)
    df = with_source_year(raw)
    parsed = {c: parse_export_timestamp(c) for c in TIMESTAMP_COLUMNS if c in present}
    df = df.withColumns(parsed)
    durations = {seconds_column(name): elapsed_seconds(a, b)
                 for name, a, b in DURATIONS if a in present and b in present}
    return df.withColumns(durations)


def render_durations(parsed: DataFrame) -> DataFrame:
    """Replace ``<name>_s`` seconds by ``<name>`` text ``HH:MM:SS``, keeping column order."""
    out = []
    for c in parsed.columns:
        if c.endswith("_s") and c[:-2] in DURATION_NAMES:
            out.append(format_duration(c).alias(c[:-2]))
        else:
            out.append(F.col(c))
    return parsed.select(*out)


def process_berthings(raw: DataFrame) -> DataFrame:
    """Raw export rows to processed rows: parsed timestamps and the six duration texts."""
    return render_durations(parse_berthings(raw))


def duration_seconds(processed: DataFrame) -> DataFrame:
    """Turn each duration text of processed rows back into seconds (``<name>_s``)."""
    present = [n for n in DURATION_NAMES if n in processed.columns]
    return processed.withColumns({seconds_column(n): parse_duration(n) for n in present})
