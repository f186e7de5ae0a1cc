"""Delivered export files stored as lines: discovery, latest deliveries and header-aligned
parsing.

``file_lines`` holds one row per raw line of a delivered file: ``path`` (like
``entregas/lote007/a/2022Atracacao.txt``), ``line_no`` (1 is the header), ``line`` and
``received_at``. A batch folder is the path without its last two segments; the segment before
the file name is the delivery.

Files are ``;``-separated; a field in double quotes may hold ``;`` and doubled quotes. Columns
are matched by header name, never by position, so exports that reorder or add columns land in
the right columns. Parsing runs as one Spark plan: each line is split by ``from_csv`` and each
output column picks the field at its header's position, looked up from the file's header
joined by path.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import (BERTHING_FILE_PATTERN, CARGO_FILE_PATTERN,
                                     header_to_column, header_to_column_py)

BYTE_ORDER_MARK = "\ufeff"

# Dataset names and the file-name patterns that select their export files.
DATASET_PATTERNS = {"Atracacao": BERTHING_FILE_PATTERN, "Carga": CARGO_FILE_PATTERN}

# Columns of the export files that are integers; every other column stays text.
BERTHING_INTEGER_COLUMNS = {"IDAtracacao": "bigint"}
CARGO_INTEGER_COLUMNS = {"IDCarga": "bigint", "IDAtracacao": "bigint", "TEU": "int",
                         "QTCarga": "bigint"}


def path_parts(path: str | Column = "path") -> dict[str, Column]:
    """``batch``, ``delivery`` and ``file_name`` of a delivered file path."""
    parts = F.split(F.col(path) if isinstance(path, str) else path, "/")
    n = F.size(parts)
    return {
        "batch": F.array_join(F.slice(parts, F.lit(1), F.greatest(n - 2, F.lit(0))), "/"),
        "delivery": F.when(n >= 2, F.element_at(parts, n - 1)),
        "file_name": F.element_at(parts, n),
    }


def delivered_files(file_lines: DataFrame) -> DataFrame:
    """Every delivered file: ``path``, ``batch``, ``delivery``, ``file_name``, ``dataset``,
    ``source_year``, ``received_at`` and ``n_lines`` (header included).

    A file belongs to a dataset when its name matches that dataset's pattern exactly (anchored,
    case-sensitive); for all others ``dataset`` and ``source_year`` are NULL. Lines are counted
    with a map-side combined grouping by path.
    """
    files = file_lines.groupBy("path").agg(F.max("received_at").alias("received_at"),
                                           F.count(F.lit(1)).alias("n_lines"))
    parts = path_parts()
    dataset = F.coalesce(*[F.when(parts["file_name"].rlike(pattern), F.lit(name))
                           for name, pattern in DATASET_PATTERNS.items()])
    year = F.when(dataset.isNotNull(), F.substring(parts["file_name"], 1, 4).try_cast("int"))
    return files.select("path", *[v.alias(k) for k, v in parts.items()],
                        dataset.alias("dataset"), year.alias("source_year"),
                        F.col("received_at").cast("timestamp_ntz"), "n_lines")


def discover_files(file_lines: DataFrame) -> DataFrame:
    """Delivered export files a refresh would read, every delivery, decoys left out."""
    return delivered_files(file_lines).where(F.col("dataset").isNotNull())


def latest_deliveries(discovered: DataFrame) -> DataFrame:
    """Per batch folder and file name, the delivery with the latest ``received_at``."""
    latest = discovered.groupBy("batch", "file_name").agg(
        F.max(F.struct("received_at", "path")).alias("_latest"))
    return discovered.join(latest.select(F.col("_latest.path").alias("path")), "path",
                           "left_semi")


def split_fields(line: str | Column, n_fields: int, sep: str) -> Column:
    """Split a delimited line into an array of ``n_fields`` text fields (NULL for empty).

    The parsed line is handed to a lambda, so it is parsed once for all fields. Filters would
    otherwise parse it again for each one."""
    schema = ", ".join(f"f{i} STRING" for i in range(n_fields))
    parsed = F.from_csv(F.col(line) if isinstance(line, str) else line, schema,
                        {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return F.transform(F.array(parsed), lambda row: F.array(
        *[row[f"f{i}"] for i in range(n_fields)]))[0]


def strip_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def header_names(lines: DataFrame, n_fields: int, sep: str = ";") -> DataFrame:
    """Per path, the header's mapped column names in file order (``names`` array)."""
    header = lines.where(F.col("line_no") == 1).select(
        "path", split_fields(strip_bom(F.col("line")), n_fields, sep).alias("_raw"))
    return header.select("path", F.filter(F.transform("_raw", header_to_column),
                                          lambda x: x.isNotNull()).alias("names"))


def _max_fields(lines: DataFrame, sep: str) -> int:
    # Field count of the widest header; a small aggregate over header lines only.
    widest = (lines.where(F.col("line_no") == 1)
              .agg(F.max(F.size(F.split("line", sep))).alias("n")).collect()[0]["n"])
    return int(widest or 1)


def parse_header(line: str, sep: str = ";") -> list[str]:
    """Mapped column names of one header line (byte-order mark dropped, quotes respected)."""
    fields = next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)], delimiter=sep,
                             quotechar='"', doublequote=True), [])
    return [header_to_column_py(f) for f in fields]


def _arrow_rows(rows: list[tuple], columns: list[tuple[str, pa.DataType]]) -> pa.Table:
    """Rows as an Arrow table: a DataFrame made of it has a size that the planner knows."""
    return pa.table([pa.array([row[i] for row in rows], kind)
                     for i, (_, kind) in enumerate(columns)], names=[name for name, _ in columns])


def matched_headers(file_lines: DataFrame, dataset: str, required: Sequence[str], sep: str = ";",
                    files: DataFrame | None = None) -> tuple[list[tuple], list[tuple]]:
    """The latest delivery of each export file of ``dataset``, in order of path.

    One small job fetches the files with their header lines (one short row per file). Returns
    (path, file name, year, mapped column names) of those whose header can be matched by name, and
    (path, reasons) of the others: a ``required`` column is missing or a name repeated."""
    discovered = discover_files(file_lines) if files is None else files
    latest = latest_deliveries(discovered.where(F.col("dataset") == dataset))
    chosen = (latest.select("path", F.col("file_name").alias("source_file"), "source_year")
              .join(file_lines.where(F.col("line_no") == 1).select("path", "line"), "path",
                    "left")
              .collect())
    good, rejected = [], []
    for r in sorted(chosen, key=lambda r: r["path"]):
        names = parse_header(r["line"] or "", sep)
        reasons = [f"missing {c}" for c in required if c not in names]
        if len(set(names)) < len(names):
            reasons.append("repeated name")
        if reasons:
            rejected.append((r["path"], reasons))
        else:
            good.append((r["path"], r["source_file"], r["source_year"], names))
    return good, rejected


def read_export_files(file_lines: DataFrame, dataset: str, integer_columns: dict[str, str],
                      required: Sequence[str], sep: str = ";",
                      files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of the latest delivery of each export file of ``dataset``, aligned by header name.

    Returns ``(rows, rejected)``. ``rows`` has ``path``, ``line_no``, ``source_file``,
    ``source_year``, the ``required`` columns and one column per mapped header name found in any
    file (union by name; a column missing from a file is NULL there). Empty fields are NULL;
    values stay text, untrimmed, except ``integer_columns``. ``rejected`` lists files whose header cannot be
    matched by name (a ``required`` column missing or a name repeated), with the reason;
    their lines are not read.

    The mapped names of :func:`matched_headers` travel back to the executors as a per-file table
    whose size the planner knows, so it decides how to join it to the lines.
    ``files`` may pass the already discovered file table (one row per delivered file).
    """
    spark = file_lines.sparkSession
    good, rejected = matched_headers(file_lines, dataset, required, sep, files)
    n_fields = max([len(g[3]) for g in good] or [1])
    columns = sorted({*required, *(n for g in good for n in g[3])})
    per_file = spark.createDataFrame(_arrow_rows(good, [
        ("path", pa.string()), ("source_file", pa.string()), ("source_year", pa.int32()),
        ("names", pa.list_(pa.string()))]))
    rejected_df = spark.createDataFrame(_arrow_rows(rejected, [
        ("path", pa.string()), ("reasons", pa.list_(pa.string()))]))
    data = (file_lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(per_file, "path")
            .select("path", "line_no", "source_file", "source_year", "names",
                    split_fields("line", n_fields, sep).alias("_fields")))

    def field(name: str) -> Column:
        pos = F.array_position("names", name)
        value = F.when(pos > 0, F.element_at("_fields", pos.cast("int")))
        kind = integer_columns.get(name)
        return (value.try_cast(kind) if kind else value).alias(name)

    rows = data.select("path", "line_no", "source_file",
                       F.col("source_year").cast("int"), *[field(n) for n in columns])
    return rows, rejected_df


def read_berthing_files(file_lines: DataFrame,
                        files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Berthing export files (``202?Atracacao.txt``), latest delivery per batch and name."""
    return read_export_files(file_lines, "Atracacao", BERTHING_INTEGER_COLUMNS,
                             ["IDAtracacao"], files=files)


def read_cargo_files(file_lines: DataFrame,
                     files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cargo export files (``202?Carga.txt``), latest delivery per batch and name."""
    return read_export_files(file_lines, "Carga", CARGO_INTEGER_COLUMNS,
                             ["IDCarga", "IDAtracacao"], files=files)


def delivery_outcomes(file_lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """What a refresh did with every delivered file: one row per ``path`` with ``dataset``,
    ``source_year``, ``outcome`` and ``n_lines``.

    The outcome is the first that applies: ``ignored`` (not an export file), ``superseded``
    (the same folder and name has a later delivery), ``rejected`` (``rejected`` names the files
    whose header could not be matched), ``no_berthing_file`` (cargo of a year without any
    berthing export) or ``used``.
    """
    files = delivered_files(file_lines)
    exports = files.where(F.col("dataset").isNotNull())
    marks = [latest_deliveries(exports).select("path", F.lit(True).alias("_latest")),
             rejected.select("path", F.lit(True).alias("_rejected")).distinct()]
    years = (exports.where(F.col("dataset") == "Atracacao").select("source_year").distinct()
             .withColumn("_has_berthings", F.lit(True)))
    for mark in marks:
        files = files.join(mark, "path", "left")
    outcome = (F.when(F.col("dataset").isNull(), "ignored")
               .when(F.col("_latest").isNull(), "superseded")
               .when(F.col("_rejected"), "rejected")
               .when((F.col("dataset") == "Carga") & F.col("_has_berthings").isNull(),
                     "no_berthing_file").otherwise("used"))
    return (files.join(years, "source_year", "left")
            .select("path", "dataset", "source_year", outcome.alias("outcome"), "n_lines"))


def with_columns(rows: DataFrame, columns: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Select ``columns`` in order, adding typed NULLs for those no file had."""
    present = set(rows.columns)
    return rows.select(*[F.col(c) if c in present
                         else F.lit(None).cast(types.get(c, "string")).alias(c)
                         for c in columns])


def schema_drift_report(file_lines: DataFrame, expected: dict[str, Sequence[str]]) -> DataFrame:
    """Compare each delivered export file's header with the expected columns.

    ``expected`` maps a dataset name to its expected column names in table order. One row per
    discovered file (every delivery): ``missing`` and ``extra`` names (sorted) and
    ``same_order``, whether the names present in both appear in the same relative order.
    """
    files = discover_files(file_lines).select("path", "dataset")
    lines = file_lines.join(files, "path", "left_semi")
    n_fields = _max_fields(lines, ";")
    headers = header_names(lines, n_fields).join(files, "path")
    wanted = None
    for name, cols in expected.items():
        arr = F.array(*[F.lit(c) for c in cols])
        wanted = (F.when(F.col("dataset") == name, arr) if wanted is None
                  else wanted.when(F.col("dataset") == name, arr))
    with_expected = headers.withColumn("_expected", wanted)
    in_header = F.filter("names", lambda x: F.array_contains(F.col("_expected"), x))
    in_expected = F.filter("_expected", lambda x: F.array_contains(F.col("names"), x))
    return with_expected.select(
        "path", "dataset",
        F.array_sort(F.array_except("_expected", "names")).alias("missing"),
        F.array_sort(F.array_except("names", "_expected")).alias("extra"),
        (in_header == in_expected).alias("same_order"))


# Delivered export files a refresh would read (DuckDB), for cross-checking discovery.
DISCOVER_FILES_SQL = r"""
WITH f AS (
  SELECT path, max(received_at) AS received_at, count(*) AS n_lines,
    string_split(path, '/') AS parts
  FROM file_lines GROUP BY path
)
SELECT path, array_to_string(parts[1:len(parts) - 2], '/') AS batch,
  parts[len(parts) - 1] AS delivery, parts[len(parts)] AS file_name,
  CASE WHEN regexp_full_match(parts[len(parts)], '202[0-9]Atracacao\.txt') THEN 'Atracacao'
       ELSE 'Carga' END AS dataset,
  CAST(substr(parts[len(parts)], 1, 4) AS INTEGER) AS source_year, received_at, n_lines
FROM f
WHERE regexp_full_match(parts[len(parts)], '202[0-9]Atracacao\.txt')
   OR regexp_full_match(parts[len(parts)], '202[0-9]Carga\.txt')"""
