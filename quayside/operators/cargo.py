"""Cargo lines: current lines, net tons, and dating by the berthing's operation start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import parse_weight
from quayside.operators.berthings import parse_export_timestamp, with_source_year


def current_cargo(cargo: DataFrame, *columns: str) -> DataFrame:
    """One row per ``IDCarga`` with the given columns (all if none are named).

    Rows sharing an ``IDCarga`` are exact copies, so distinct rows are current lines. Naming the
    columns keeps the others out of the scan and the grouping, which combines copies map-side by
    hashing."""
    return (cargo.select("IDCarga", *columns) if columns else cargo).distinct()


def with_tons(cargo: DataFrame) -> DataFrame:
    """Add ``tons``: ``Peso_Liquido`` parsed with its decimal comma, else NULL."""
    return cargo.withColumn("tons", parse_weight("Peso_Liquido"))


def berthing_attributes(current: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Per current berthing: operation-start ``Ano`` and ``Mes`` plus the requested columns.

    ``current`` is parsed current berthings (one row per ``IDAtracacao``).
    """
    return current.select(
        "IDAtracacao",
        F.year("Data_Inicio_Operacao").cast("int").alias("Ano"),
        F.month("Data_Inicio_Operacao").cast("int").alias("Mes"),
        *[F.col(c).alias(f"berthing_{c}") for c in columns],
    )


def attach_by_keys(rows: DataFrame, attributes: DataFrame,
                   keys: Sequence[str] = ("IDAtracacao",)) -> DataFrame:
    """Left-join ``attributes`` onto ``rows`` by ``keys``.

    Rows with a NULL in a key never match. They would all hash to one join partition, so an extra
    key spreads them: it is 0 on both sides where all keys are present.
    """
    keys = list(keys)
    extra = [c for c in attributes.columns if c not in keys]
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    spread = rows.withColumn("_spread", F.when(complete, F.lit(0).cast("long"))
                             .otherwise(F.xxhash64(*rows.columns)))
    # The remainder by 1 is 0 as well, but unlike a constant it stays a join key in the plan.
    attributes = attributes.withColumn("_spread", F.pmod(F.xxhash64(*keys), F.lit(1)).cast("long"))
    return spread.join(attributes, [*keys, "_spread"], "left").select(*rows.columns, *extra)


def dated_totals(cargo_tons: DataFrame, current: DataFrame, line_keys: Sequence[str],
                 measures: dict[str, Column], berthing_columns: Sequence[str] = ()) -> DataFrame:
    """Sum ``measures`` per berthing and line keys, then attach the berthing's attributes.

    Lines are first combined per (``IDAtracacao``, ``line_keys``), so a port call with
    thousands of lines reaches the join as a few rows: the join input shrinks and a hot call
    cannot skew it. ``measures`` must be additive (counts and sums); callers sum them again
    over their final groups.
    """
    per_call = cargo_tons.groupBy("IDAtracacao", *line_keys).agg(
        *[expr.alias(name) for name, expr in measures.items()])
    # Lines without an id have already collapsed to one row per key combination here, so
    # a plain left join cannot pile them into one partition.
    return per_call.join(berthing_attributes(current, berthing_columns), "IDAtracacao", "left")


def line_measures() -> dict[str, Column]:
    """Additive per-line measures used by the tonnage reports."""
    return {
        "n_lines": F.count(F.lit(1)),
        "n_weighed": F.count("tons"),
        "tons": F.sum("tons"),
    }


def sum_of(name: str, default_zero: bool = True) -> Column:
    total = F.sum(name)
    return (F.coalesce(total, F.lit(0)) if default_zero else total).alias(name)


def operation_starts(berthings: DataFrame) -> DataFrame:
    """Per berthing row: id, file year and the year and month its operation began (NULL when
    the rows have no operation-start column at all)."""
    kind = dict(berthings.dtypes).get("Data_Inicio_Operacao")
    if kind is None:
        start = F.lit(None).cast("timestamp_ntz")
    elif kind == "string":
        start = parse_export_timestamp("Data_Inicio_Operacao")
    else:
        start = F.col("Data_Inicio_Operacao")
    return (with_source_year(berthings)
            .select("IDAtracacao", "source_year",
                    F.year(start).cast("int").alias("Ano_Inicio_Operacao"),
                    F.month(start).cast("int").alias("Mes_Inicio_Operacao")))


def enrich_cargo(cargo: DataFrame, berthings: DataFrame,
                 berthing_years: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Tag cargo with the year and month its berthing's operation began, same file year only.

    Returns ``(enriched, dropped)``. Cargo of a file year without berthings is dropped and
    counted in ``dropped`` (``source_year``, ``n_rows``). The berthing years are those of
    ``berthing_years`` (one ``source_year`` column, e.g. from the list of delivered files, so
    a header-only file still counts) or, when not given, those of the berthing rows. Every
    other line is matched to all berthing rows of the same ``IDAtracacao`` and file year, so a
    repeated berthing row multiplies its cargo; unmatched lines and NULL ids stay once with
    NULLs.
    """
    cargo = with_source_year(cargo)
    parents = operation_starts(berthings)
    # File years are four-digit values, so this list is bounded and safe to broadcast.
    years = parents if berthing_years is None else berthing_years
    berthing_years = F.broadcast(years.select("source_year").distinct())
    kept = cargo.join(berthing_years, "source_year", "left_semi")
    dropped = (cargo.join(berthing_years, "source_year", "left_anti")
               .groupBy("source_year").agg(F.count(F.lit(1)).alias("n_rows")))
    enriched = attach_by_keys(kept, parents, ["IDAtracacao", "source_year"])
    out_cols = [*cargo.columns, "Ano_Inicio_Operacao", "Mes_Inicio_Operacao"]
    return enriched.select(*out_cols), dropped
