"""Text helpers: file names, header names, weights, month names and labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accented letters found in export headers and their plain forms, in matching positions
# (ordinal indicators become the plain letter: "Nº" becomes "No").
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑºª"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCNoa"

# Three-letter Portuguese month names as exported, January to December.
MONTH_ABBREVIATIONS = ["jan", "fev", "mar", "abr", "mai", "jun",
                       "jul", "ago", "set", "out", "nov", "dez"]

# Net weight text: digits with an optional decimal comma and more digits.
WEIGHT_PATTERN = r"^[0-9]+(,[0-9]+)?$"

# Export file names, anchored at both ends and case-sensitive.
BERTHING_FILE_PATTERN = r"^202[0-9]Atracacao\.txt$"
CARGO_FILE_PATTERN = r"^202[0-9]Carga\.txt$"

# A foreign place code: X followed by four digits.
FOREIGN_PLACE_PATTERN = r"^X[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_year(source_file: str | Column) -> Column:
    """The four-digit year in an export file name, as INT (NULL when there is none)."""
    return F.regexp_extract(_col(source_file), r"([0-9]{4})", 1).try_cast("int")


def last_segment(path: str | Column) -> Column:
    """The last ``/``-separated segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def header_to_column(name: str | Column) -> Column:
    """Map an export header name to a column name: drop accents, spaces become ``_``."""
    return F.regexp_replace(F.translate(_col(name), ACCENTED, PLAIN), " ", "_")


def header_to_column_py(name: str) -> str:
    """Python form of :func:`header_to_column`, for column lists known when planning."""
    return name.translate(str.maketrans(ACCENTED, PLAIN)).replace(" ", "_")


def parse_weight(text: str | Column) -> Column:
    """Net tons from text with a decimal comma (``'1305,795'``); anything else is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(WEIGHT_PATTERN),
                  F.regexp_replace(t, ",", ".").try_cast("double"))


def month_number(abbreviation: str | Column) -> Column:
    """Map the exported ``'jan'..'dez'`` (exact lower case) to 1..12, anything else NULL."""
    arr = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(arr, _col(abbreviation))
    return F.when(pos > 0, pos.cast("int"))


def _canonical(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.split()).lower()


@F.pandas_udf(T.StringType())
def canonical_label(labels: pd.Series) -> pd.Series:
    """Compatibility-decompose, drop combining marks, trim, collapse blanks and lower-case.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched UDF; callers
    apply it to distinct labels only.
    """
    return labels.map(_canonical)
