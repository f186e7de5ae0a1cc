"""Yearly export archives: downloading them and taking out their text member.

Downloads run on executors: the manifest of URLs is spread over tasks and each task fetches
its URLs with the standard library, returning a row per URL whether it succeeded or not, so
one failure never stops the others. Extraction opens each archive in a task, takes the first
member whose name ends in ``.txt`` (case-sensitive, archive order), refuses absolute or
``..`` member names, and streams the member's lines out in bounded batches.
"""

from __future__ import annotations

import io
import posixpath
import urllib.request
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status string, content binary, n_bytes long, error string"
LINES_SCHEMA = "archive string, member string, status string, line_no long, line string"

# Lines emitted per batch while reading an archive member.
LINES_PER_BATCH = 10000


def _fetch_batches(batches: Iterator[pd.DataFrame], timeout: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for url in pdf["url"]:
            try:
                with urllib.request.urlopen(url, timeout=timeout) as response:
                    data = response.read()
                rows.append((url, "ok", data, len(data), None))
            except Exception as error:
                rows.append((url, "error", None, 0, type(error).__name__))
        yield pd.DataFrame(rows, columns=["url", "status", "content", "n_bytes", "error"])


def fetch_archives(manifest: DataFrame, url_column: str = "url", tasks: int | None = None,
                   timeout: float = 120.0) -> DataFrame:
    """Fetch every URL of ``manifest``: (``url``, ``status`` ok/error, ``content``,
    ``n_bytes``, ``error`` kind). URLs are hash-partitioned over ``tasks`` tasks."""
    urls = manifest.select(F.col(url_column).alias("url")).where(F.col("url").isNotNull())
    spread = urls.repartition(tasks, "url") if tasks else urls.repartition("url")
    return spread.mapInPandas(lambda it: _fetch_batches(it, timeout), FETCH_SCHEMA)


def unsafe_member(name: str) -> bool:
    """True for member names that would leave the extraction folder."""
    if name.startswith("/") or name.startswith("\\") or (len(name) > 1 and name[1] == ":"):
        return True
    return ".." in posixpath.normpath(name.replace("\\", "/")).split("/")


def _lines_of(archive: str, content: bytes) -> Iterator[list]:
    def status(kind: str, member: str | None = None) -> list:
        return [(archive, member, kind, None, None)]

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            member = next((m for m in zf.namelist() if m.endswith(".txt")), None)
            if member is None:
                yield status("no_member")
                return
            if unsafe_member(member):
                yield status("unsafe_member", member)
                return
            batch, line_no = [], 0
            with zf.open(member) as fh:
                for raw in fh:
                    line_no += 1
                    text = raw.decode("utf-8").removesuffix("\n").removesuffix("\r")
                    batch.append((archive, member, "ok", line_no, text))
                    if len(batch) >= LINES_PER_BATCH:
                        yield batch
                        batch = []
            yield batch or ([] if line_no else status("empty_member", member))
    except (zipfile.BadZipFile, OSError, UnicodeDecodeError, EOFError):
        yield status("error")


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", "member", "status", "line_no", "line"]
    for pdf in batches:
        for archive, content in zip(pdf["archive"], pdf["content"]):
            for rows in _lines_of(archive, bytes(content) if content is not None else b""):
                if rows:
                    yield pd.DataFrame(rows, columns=columns)


def extract_zip_text(archives: DataFrame, name_column: str = "url",
                     content_column: str = "content") -> DataFrame:
    """Lines of the first ``.txt`` member of each archive, or one status row per archive
    that has no such member, an unsafe member name, or cannot be read."""
    return (archives.select(F.col(name_column).alias("archive"),
                            F.col(content_column).alias("content"))
            .where(F.col("content").isNotNull())
            .mapInPandas(_extract_batches, LINES_SCHEMA))


def archive_lines_as_deliveries(lines: DataFrame, received_at) -> DataFrame:
    """Extracted lines shaped like delivered file lines (``path`` is the member name)."""
    return lines.where(F.col("status") == "ok").select(
        F.col("member").alias("path"), "line_no", "line",
        F.lit(received_at).cast("timestamp_ntz").alias("received_at"))
