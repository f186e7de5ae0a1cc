"""Export timestamps and port-call durations as native column expressions.

Exports write times as ``dd/MM/yyyy HH:mm:ss`` local wall-clock text with no zone. A value is
valid when, after trimming spaces, it has exactly that shape (two-digit day, month, hour,
minute and second, four-digit year) and names a real calendar time. Everything else, such as
junk tokens, impossible dates, ISO layouts or unpadded fields, becomes NULL. Parsing builds a
``TIMESTAMP_NTZ`` from the digits, so the session time zone never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid export timestamp after trimming spaces.
EXPORT_TIMESTAMP_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Shape of a rendered duration: hours (one or more digits), minutes and seconds below 60.
DURATION_TEXT_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only (tabs and other blanks stay)."""
    return F.trim(_col(c))


def is_valid_export_timestamp(c: str | Column) -> Column:
    """True when the text parses as a valid export timestamp; false otherwise (never NULL)."""
    return F.coalesce(parse_export_timestamp(c).isNotNull(), F.lit(False))


def parse_export_timestamp(c: str | Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` text (spaces trimmed) into ``TIMESTAMP_NTZ`` or NULL."""
    t = trim_spaces(c)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    built = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2),
                                     part(12, 2), part(15, 2), part(18, 2))
    # the builder would roll a seconds field of 60 into the next minute; it is not a clock time
    return F.when(t.rlike(EXPORT_TIMESTAMP_PATTERN) & (part(18, 2) < 60), built)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Absolute difference of two timestamps in whole seconds; NULL if either is NULL.

    The absolute value makes reversed events (berthed before arrival) look like valid waits,
    as the exports' own durations do.
    """
    return F.abs(F.timestamp_diff("SECOND", _col(start), _col(end)))


def format_duration(seconds: str | Column) -> Column:
    """Render seconds as ``HH:MM:SS`` with hours zero-padded to two digits and never wrapped.

    ``123:04:05`` stays 123 hours. NULL stays NULL (``format_string`` alone would print it).
    """
    s = _col(seconds)
    hours = F.floor(s / F.lit(3600))
    minutes = F.floor((s % F.lit(3600)) / F.lit(60))
    secs = s % F.lit(60)
    return F.when(s.isNotNull(), F.format_string("%02d:%02d:%02d", hours, minutes, secs))


def parse_duration(text: str | Column) -> Column:
    """Turn ``H:MM:SS`` text back into seconds; malformed text or overflow gives NULL."""
    t = _col(text)
    matched = t.rlike(DURATION_TEXT_PATTERN)
    hours = F.regexp_extract(t, DURATION_TEXT_PATTERN, 1).try_cast("bigint")
    minutes = F.regexp_extract(t, DURATION_TEXT_PATTERN, 2).cast("bigint")
    secs = F.regexp_extract(t, DURATION_TEXT_PATTERN, 3).cast("bigint")
    total = F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + secs)
    return F.when(matched, total)


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_calendar_years(ts: str | Column, years) -> Column:
    """Half-open range test for calendar years, written so it can prune by value ranges."""
    c = _col(ts)
    cond = None
    for y in sorted(set(years)):
        one = (c >= year_start(y)) & (c < year_start(y + 1))
        cond = one if cond is None else (cond | one)
    return cond if cond is not None else F.lit(False)
