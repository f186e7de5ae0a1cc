"""Loading fact tables: targets, by-name appends, validated batch loads and audit rows.

A fact target is either a JDBC table, when ``WAREHOUSE_JDBC_URL`` (with optional
``WAREHOUSE_JDBC_USER``, ``WAREHOUSE_JDBC_PASSWORD`` and ``WAREHOUSE_JDBC_DRIVER``) is set in
the environment, or a declared catalog table stored as Parquet. Connection settings never appear
in code.

A batch is checked against the target itself before anything is appended, and is loaded whole or
refused whole. Loading the same batch again is therefore refused and stores nothing.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.warehouse import (FACT_BERTHING_SCHEMA, INT32_MAX, INT32_MIN, TEXT_LIMIT,
                                          check_primary_key)
from quayside.sources.loader_csv import (CARGO_LOADER_COLUMNS, DECIMAL_POINT_PATTERN,
                                         NULL_TOKENS, convert, loader_fields)

# The warehouse fact tables and their declared columns.
FACT_TABLE_COLUMNS = {
    "atracacao_fato": (
        "IDAtracacao INT NOT NULL, Tipo_Navegacao VARCHAR(100), CDTUP VARCHAR(100), "
        "IDBerco VARCHAR(100), Berco VARCHAR(100), Porto VARCHAR(100), Apelido VARCHAR(100), "
        "Complexo_Portuario VARCHAR(100), Tipo_Autoridade_Portuaria VARCHAR(100), "
        "Data_Atracacao DATE, Data_Chegada DATE, Data_Desatracacao DATE, Ano INT, Mes INT"),
    "carga_fato": (
        "IDCarga INT NOT NULL, IDAtracacao INT, Origem VARCHAR(100), Destino VARCHAR(100), "
        "Tipo_Operacao VARCHAR(100), Peso_Liquido DOUBLE, Ano INT, Mes INT"),
}

# The export name in each table's loader files (2021Atracacao.csv), and its key.
FACT_FILES = {"atracacao_fato": "Atracacao", "carga_fato": "Carga"}
FACT_KEYS = {"atracacao_fato": "IDAtracacao", "carga_fato": "IDCarga"}


@dataclass
class TableTarget:
    """A catalog table stored as Parquet at ``location``. A fact table is declared with its types
    when it does not exist yet, any other takes the columns of its first batch."""
    spark: SparkSession
    name: str
    location: str
    columns: str | None = None

    def read(self) -> DataFrame | None:
        if self.columns:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) "
                           f"USING parquet LOCATION '{self.location}'")
        elif not self.spark.catalog.tableExists(self.name):
            return None
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        stored = self.read()
        if stored is None:
            self.spark.catalog.createTable(self.name, path=self.location, source="parquet",
                                           schema=df.schema)
            stored = self.spark.table(self.name)
        (df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema])
         .write.insertInto(self.name))


@dataclass
class JdbcTarget:
    """A fact table in a database reached over JDBC; Spark creates it when missing."""
    spark: SparkSession
    table: str
    url: str
    properties: dict

    def _exists(self) -> bool:
        """Ask the database for its tables; an unreachable database is an error, not an
        empty table."""
        jvm = self.spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, settings)
        try:
            tables = connection.getMetaData().getTables(None, None, "%", None)
            wanted = self.table.split(".")[-1].lower()
            while tables.next():
                if tables.getString("TABLE_NAME").lower() == wanted:
                    return True
            return False
        finally:
            connection.close()

    def read(self) -> DataFrame | None:
        if not self._exists():
            return None
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def append(self, df: DataFrame) -> None:
        # The JDBC writer names the columns in its INSERT, so values land by name.
        (df.write.option("batchsize", 10000).option("numPartitions", 8)
         .jdbc(self.url, self.table, mode="append", properties=self.properties))


def fact_target(spark: SparkSession, table: str, fallback_location: str):
    """The JDBC table named ``table`` when the environment names a database, otherwise a catalog
    table stored below ``fallback_location``, with a name of its own for each such location."""
    url = os.environ.get("WAREHOUSE_JDBC_URL")
    if url:
        props = {}
        for key, env in (("user", "WAREHOUSE_JDBC_USER"), ("password", "WAREHOUSE_JDBC_PASSWORD"),
                         ("driver", "WAREHOUSE_JDBC_DRIVER")):
            if os.environ.get(env):
                props[key] = os.environ[env]
        return JdbcTarget(spark, table, url, props)
    location = f"{fallback_location.rstrip('/')}/{table}"
    name = f"{table}_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    return TableTarget(spark, name, location, FACT_TABLE_COLUMNS.get(table))


def append_by_name(target, batch: DataFrame) -> None:
    """Append ``batch`` to ``target`` matching columns by name; no index column is added."""
    target.append(batch)


# --- loader batch validation -------------------------------------------------------------

def _is_int(text: Column, lo: int = INT32_MIN, hi: int = INT32_MAX) -> Column:
    value = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("decimal(38,0)"))
    return value.isNotNull() & (value >= lo) & (value <= hi)


def _key_checks(rows: DataFrame, key: str, existing: DataFrame | None) -> DataFrame:
    """Add ``_key_bad``: the key is NULL, not a 32-bit integer, repeated in the batch, or
    already loaded. Keys are compared as numbers, so ``007`` repeats ``7``."""
    number = F.when(_is_int(F.col(key)), F.col(key).try_cast("bigint"))
    rows = rows.withColumn("_k", number)
    repeats = (rows.where(F.col("_k").isNotNull()).groupBy("_k")
               .agg(F.count(F.lit(1)).alias("_key_rows")))
    flagged = rows.join(repeats, "_k", "left")
    bad = F.col("_k").isNull() | (F.col("_key_rows") >= 2)
    if existing is not None:
        loaded = (existing.select(F.col(key).cast("bigint").alias("_k")).distinct()
                  .withColumn("_loaded", F.lit(True)))
        flagged = flagged.join(loaded, "_k", "left")
        bad = bad | F.col("_loaded").isNotNull()
    return flagged.withColumn("_key_bad", F.coalesce(bad, F.lit(False)))


def _value_checks(types: list[tuple[str, str]], key: str) -> list[tuple[str, str, Column]]:
    """Column, violation and condition for every loader value that breaks its declared type."""
    checks = []
    for c, kind in types:
        value = F.col(c)
        if kind == "string":
            checks.append((c, "too_long", F.length(value) > TEXT_LIMIT))
        elif kind == "date":
            checks.append((c, "not_convertible", value.isNotNull() & convert(value, "date").isNull()))
        elif kind == "double":
            checks.append((c, "not_convertible", ~value.rlike(DECIMAL_POINT_PATTERN)))
        else:
            whole = value.rlike(r"^[+-]?[0-9]+$")
            checks += [(c, "not_convertible", ~whole), (c, "out_of_range", whole & ~_is_int(value))]
    return [(c, violation, F.coalesce(bad, F.lit(False))) for c, violation, bad in checks]


def count_violations(batch: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per column and violation with the batch rows that have it; none when zero."""
    counts = batch.agg(*[F.count_if(bad).alias(f"c{i}") for i, (_, _, bad) in enumerate(checks)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("violation"),
                                 F.col(f"c{i}").alias("n_rows"))
                        for i, (c, v, _) in enumerate(checks)])
    return counts.select(F.inline(entries)).where(F.col("n_rows") > 0)


def loader_batch(file_lines: DataFrame, file_name: str,
                 columns: list[tuple[str, str]]) -> DataFrame:
    """Text rows of the loader files named ``file_name``, null tokens already NULL."""
    data, _ = loader_fields(file_lines, file_name)

    def field(name: str) -> Column:
        pos = F.array_position("names", name)
        raw = F.when(pos > 0, F.element_at("_fields", pos.cast("int")))
        return F.when(~raw.isin(NULL_TOKENS), raw).alias(name)

    return data.select("path", "line_no", *[field(c) for c, _ in columns])


def validate_batch(batch: DataFrame, columns: list[tuple[str, str]], key: str,
                   existing: DataFrame | None) -> DataFrame:
    """Flag every batch row: ``violating`` when its key or any value breaks the fact schema."""
    bad = F.col("_key_bad")
    for _, _, condition in _value_checks(columns, key):
        bad = bad | condition
    return _key_checks(batch, key, existing).withColumn("violating", bad)


def typed_rows(valid: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return valid.select(*[convert(F.col(c), kind).alias(c) for c, kind in columns])


@dataclass
class LoadOutcome:
    target: str
    found: bool
    n_rows: int
    n_violating: int
    n_loaded: int


def _loaded_keys(target, key: str, others: DataFrame | None = None) -> DataFrame | None:
    """The keys a table holds already, with those of another table that shares them."""
    keys = [df.select(F.col(key).cast("bigint").alias(key))
            for df in (target.read(), others) if df is not None]
    return keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1]) if keys else None


def _store_violations(batch: DataFrame, loaded: DataFrame | None, key: str,
                      checks: list[tuple[str, str, Column]], location: str) -> None:
    """Write what is wrong with a refused batch: ``keys`` lists the ids that would break the key,
    ``types`` counts the values that do not fit their column."""
    numbers = batch.select(F.col(key).try_cast("bigint").alias(key))
    check_primary_key(numbers, numbers.limit(0) if loaded is None else loaded, key) \
        .write.parquet(f"{location}/keys")
    count_violations(batch, checks).write.parquet(f"{location}/types")


def load_batch(spark: SparkSession, file_lines: DataFrame, table: str, year: int,
               columns: list[tuple[str, str]], target, others: DataFrame | None,
               violations_location: str) -> LoadOutcome:
    """Validate one loader batch and append it whole, or refuse it whole.

    The decision needs one small count; the batch itself is flagged once, stored with its
    flags, and read back for both the count and the append, so it is parsed only once.
    """
    file_name, key = f"{year}{FACT_FILES[table]}.csv", FACT_KEYS[table]
    present = file_lines.where(F.col("path").endswith("/" + file_name)
                               | (F.col("path") == file_name)).limit(1).count() > 0
    if not present:
        return LoadOutcome(table, False, 0, 0, 0)
    loaded = _loaded_keys(target, key, others)
    # every load keeps its flagged batch in a folder of its own
    location = f"{violations_location.rstrip('/')}/{table}/run={uuid.uuid4().hex[:12]}"
    validate_batch(loader_batch(file_lines, file_name, columns), columns, key, loaded) \
        .write.parquet(f"{location}/rows")
    flagged = spark.read.parquet(f"{location}/rows")
    counts = flagged.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if("violating").alias("bad")).collect()[0]
    n_rows, n_bad = int(counts["n"]), int(counts["bad"])
    if n_bad == 0:
        append_by_name(target, typed_rows(flagged, columns))
        return LoadOutcome(table, True, n_rows, 0, n_rows)
    _store_violations(flagged, loaded, key, _value_checks(columns, key), location)
    return LoadOutcome(table, True, n_rows, n_bad, 0)


def warehouse_load(spark: SparkSession, file_lines: DataFrame, existing_berthings: DataFrame,
                   location: str, year: int = 2021) -> tuple[DataFrame, DataFrame]:
    """Load one year's loader files into the berthing and cargo fact tables.

    A batch with any violating row is refused whole; a refused berthing batch does not stop
    the cargo batch. ``existing_berthings`` holds ids that count as loaded besides those in the
    target. A refused batch's rows and violations are kept under ``location/violations``. Returns
    ``(report, audit)``: one report row per table (``target``, ``status``, ``n_rows``,
    ``n_violating_rows``, ``n_loaded``) and the audit rows appended to ``location/audit``.
    """
    outcomes = []
    for table, columns, others in (("atracacao_fato", FACT_BERTHING_SCHEMA, existing_berthings),
                                   ("carga_fato", CARGO_LOADER_COLUMNS, None)):
        target = fact_target(spark, table, f"{location}/facts")
        outcomes.append(load_batch(spark, file_lines, table, year, columns, target, others,
                                   f"{location}/violations"))
    report = spark.createDataFrame(
        [(o.target, "loaded" if o.found and o.n_violating == 0 else "refused", o.n_rows,
          o.n_violating, o.n_loaded) for o in outcomes],
        "target string, status string, n_rows bigint, n_violating_rows bigint, "
        "n_loaded bigint")
    audit = spark.createDataFrame([audit_row(o) for o in outcomes],
                                  "target string, stage string, status string, n_rows bigint, "
                                  "error_kind string")
    audit.write.mode("append").parquet(f"{location}/audit")
    return report, audit


# --- processed rows ------------------------------------------------------------------------

def fit_text(rows: DataFrame) -> DataFrame:
    """Text cut to the declared length."""
    return rows.select(*[F.substring(c, 1, TEXT_LIMIT).alias(c) if kind == "string" else F.col(c)
                         for c, kind in rows.dtypes])


def load_processed(spark: SparkSession, batches: dict[str, DataFrame], years: Iterable[int],
                   location: str) -> dict[str, DataFrame]:
    """Load processed rows of the listed file years into the fact tables.

    ``batches`` maps a table name to typed rows with the table's columns and ``source_year``.
    Every table and year is one batch: it is refused whole when a key is null, outside the 32-bit
    range, repeated or already in the table, and its violations are then stored under
    ``location/violations``. One audit row per table and year goes to ``location/audit``.
    Returns the fact tables, read back.
    """
    audit, stored, years = [], {}, list(years)
    for table, rows in batches.items():
        # All years are worked out once and stored apart, so that a batch reads its own rows only.
        prepared = f"{location}/prepared/{table}/run={uuid.uuid4().hex[:12]}"
        fit_text(rows.where(F.col("source_year").isin(years))).write.partitionBy(
            "source_year").parquet(prepared)
        rows = spark.read.schema(rows.schema).parquet(prepared)
        key, target = FACT_KEYS[table], fact_target(spark, table, f"{location}/facts")
        out_of_range = [(c, "out_of_range", ~F.col(c).between(INT32_MIN, INT32_MAX))
                        for c, kind in rows.dtypes if kind == "bigint"]
        for year in years:
            run = f"{location}/violations/{table}/year={year}/run={uuid.uuid4().hex[:12]}"
            batch = rows.where(F.col("source_year") == year).drop("source_year")
            batch.write.parquet(f"{run}/rows")
            batch = spark.read.parquet(f"{run}/rows")
            _store_violations(batch, _loaded_keys(target, key), key, out_of_range, run)
            refused = any(not spark.read.parquet(f"{run}/{part}").isEmpty()
                          for part in ("keys", "types"))
            if not refused:
                append_by_name(target, batch)
            audit.append((table, int(year), "refused" if refused else "loaded",
                          0 if refused else batch.count()))
        stored[table] = target.read()
    spark.createDataFrame(audit, "target string, source_year int, status string, n_rows bigint") \
        .write.mode("append").parquet(f"{location}/audit")
    return stored


def audit_row(outcome: LoadOutcome) -> tuple:
    """The audit entry of one load step: a failed download, or an insert that succeeded or
    was refused. No paths, clock times or exception text are recorded."""
    if not outcome.found:
        return (outcome.target, "download", "failed", 0, "missing_file")
    if outcome.n_violating == 0:
        return (outcome.target, "insert", "succeeded", outcome.n_loaded, None)
    return (outcome.target, "insert", "failed", 0, "violations")


# --- versioned publishing ----------------------------------------------------------------

def publish_version(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Write ``df`` as a new version under ``root`` and point catalog table ``table`` at it.

    The version is complete (committed by the writer) before the table's location changes,
    and the switch is one catalog update, so readers of ``table`` see the old or the new
    state, never a mix. Returns the version's location.
    """
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return location


def create_fact_tables(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """Declare the two typed fact tables as Parquet catalog tables under ``location``.

    Spark enforces the ``VARCHAR(100)`` lengths when rows are inserted; keys are checked
    before loading by ``check_primary_key``. Existing tables are left as they are. Returns
    the table names.
    """
    names = []
    for table, columns in FACT_TABLE_COLUMNS.items():
        name = f"{prefix}{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{table}'")
        names.append(name)
    return names
