"""Comma-separated loader files with warehouse column names, read into typed columns.

Loader files carry the warehouse names in their header, ISO dates, decimal points and the null
tokens of the tool that wrote them. They are read from delivered lines (``file_lines``), every
file of the given name, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import last_segment
from quayside.operators.warehouse import FACT_BERTHING_SCHEMA
from quayside.sources.deliveries import strip_bom, split_fields

# Field values read as NULL (exact, case-sensitive).
NULL_TOKENS = ["", "NA", "null", "NaN"]

# A number written with an optional sign and an optional decimal point.
DECIMAL_POINT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Warehouse columns of the cargo loader file and their types.
CARGO_LOADER_COLUMNS = [
    ("IDCarga", "bigint"), ("IDAtracacao", "bigint"), ("Origem", "string"),
    ("Destino", "string"), ("Tipo_Operacao", "string"), ("Peso_Liquido", "double"),
    ("Ano", "int"), ("Mes", "int"),
]


def convert(text: Column, kind: str) -> Column:
    """Convert loader text to ``kind``; text that does not convert becomes NULL."""
    if kind == "date":
        return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    if kind == "double":
        return F.when(text.rlike(DECIMAL_POINT_PATTERN), text.try_cast("double"))
    if kind in ("int", "bigint"):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))
    return text


def loader_fields(file_lines: DataFrame, file_name: str) -> tuple[DataFrame, int]:
    """Lines of every file named ``file_name`` with header names and split fields."""
    lines = file_lines.where(last_segment("path") == file_name)
    widest = (lines.where(F.col("line_no") == 1)
              .agg(F.max(F.size(F.split("line", ","))).alias("n")).collect()[0]["n"])
    n_fields = int(widest or 1)
    header = lines.where(F.col("line_no") == 1).select(
        "path", split_fields(strip_bom(F.col("line")), n_fields, ",").alias("names"))
    data = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(header, "path")
            .select("path", "line_no", "names",
                    split_fields("line", n_fields, ",").alias("_fields")))
    return data, n_fields


def scan_loader_csv(file_lines: DataFrame, file_name: str,
                    columns: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of the loader files named ``file_name``: ``path``, ``line_no`` and
    ``columns`` matched by header name. Null tokens become NULL before conversion."""
    data, _ = loader_fields(file_lines, file_name)

    def field(name: str, kind: str) -> Column:
        pos = F.array_position("names", name)
        raw = F.when(pos > 0, F.element_at("_fields", pos.cast("int")))
        text = F.when(~raw.isin(NULL_TOKENS), raw)
        return convert(text, kind).alias(name)

    return data.select("path", "line_no", *[field(n, k) for n, k in columns])


def scan_lake_csv(file_lines: DataFrame, file_name: str = "2021Atracacao.csv") -> DataFrame:
    """The berthing loader files read into typed warehouse columns."""
    return scan_loader_csv(file_lines, file_name, FACT_BERTHING_SCHEMA)


def scan_loader_cargo_csv(file_lines: DataFrame, file_name: str = "2021Carga.csv") -> DataFrame:
    """The cargo loader files read into typed warehouse columns."""
    return scan_loader_csv(file_lines, file_name, CARGO_LOADER_COLUMNS)
