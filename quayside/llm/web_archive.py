"""Write pages to WARC archives and read them back, whole, from any number of segments.

A page is stored as the HTTP response it came in, its body in chunked transfer framing. A record
longer than a segment is split: the first part is a response record, the others are continuation
records that name it as their origin. Pages whose payload another page has too are revisit
records that refer to it.

Reading finds all records of an archive, groups the parts by their origin, orders them by segment
number, checks the total length and takes the payload out of its transfer framing. Archives are
written and read by Spark's own file sources, so they can lie in any store Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import share_package

END = b"\r\n"
RECORD_END = "\r\n\r\n"

CHUNK_BYTES = 4_096
SEGMENT_BYTES = 32_768

# An archive file is read by one task at a time; this keeps files small.
PAGES_PER_FILE = 4_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, page_id long, record_type string, refers_to long, "
           "payload_digest string, segment int, total_length long, block binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body. Chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(END, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two empty lines that end it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def record_name(page_id: int | None, digest: str) -> str:
    """The id of a page's record. Pages share one only if both their ids and payloads are equal."""
    return f"<urn:page:{digest}:{'' if page_id is None else page_id}>"


def page_records(page_id: int | None, payload: bytes, refers_to: int | None,
                 date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    digest = payload_digest(payload)
    name = record_name(page_id, digest)
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    common = {"WARC-Date": date, "Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common,
                      "WARC-Profile": REVISIT_PROFILE, "Refers-To-Page-ID": refers_to,
                      "WARC-Refers-To": record_name(refers_to, digest)},
                     f"{http}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    split = len(parts) > 1
    yield record({"WARC-Type": "response", "WARC-Record-ID": name, **common,
                  "WARC-Segment-Number": 1 if split else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>",
                      "WARC-Date": date, "Page-ID": page_id, "WARC-Segment-Origin-ID": name,
                      "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write one archived page per row of ``page_id`` and ``html`` (null: empty) to ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with the largest id is
    stored; the others refer to it. All records are dated with the time of the call. Other columns
    are ignored.
    """
    share_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = (pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
              .withColumn("digest", F.sha1("payload")))
    last = stored.groupBy("digest").agg(F.max("page_id").alias("last_id"))
    revisits = (F.col("page_id") < F.col("last_id")) & (F.octet_length("payload") >= revisit_bytes)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = (RECORD_END.encode().join(page_records(*row, date)) for row in zip(
                *(column.to_pylist() for column in batch.columns)))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["record"])

    (stored.join(last, "digest").select("page_id", "payload", F.when(revisits, F.col("last_id")))
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and the block of each record."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def _number(value: str | None) -> int | None:
    return int(value) if value else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record or segment; ``record_id`` is the origin's for continuations."""

    share_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(),
                 pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                data = io.BytesIO(content.as_buffer())
                rows, size = [], 0
                zipped = data.read(2) == b"\x1f\x8b"
                data.seek(0)
                for fields, block in parse_archive(gzip.open(data) if zipped else data):
                    kind = fields["warc-type"]
                    name = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                    rows.append((name, _number(fields.get("page-id")), None if kind == "continuation" else kind,
                                 _number(fields.get("refers-to-page-id")),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(fields.get("warc-segment-number", 1)),
                                 int(fields.get("warc-segment-total-length", 0)) or None, block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives at ``path``, put together from its segments.

    Returns ``page_id``, ``record_type`` (response or revisit), ``refers_to``, ``payload`` (null
    for revisits), ``payload_bytes``, ``payload_digest`` and ``complete``, which is false if a
    segment is missing, the total length is wrong or the payload does not have its digest. A page
    that was stored several times under one id is returned as often, and so are pages without an id.
    """
    kind = pa.struct([("payload", pa.binary()), ("payload_bytes", pa.int64()),
                      ("complete", pa.bool_())])

    def assemble(numbers: list[int], blocks: list[bytes], total: int | None, digest: str,
                 revisit: bool) -> tuple:
        block = b"".join(blocks)
        head, _, body = block.partition(b"\r\n\r\n")
        if revisit:
            length = head.lower().rpartition(b"content-length:")[2].split(END)[0]
            return None, int(length), True
        whole = numbers == list(range(1, len(numbers) + 1)) and len(block) == (total or len(block)) \
            and (total is not None or len(numbers) == 1)
        if not whole:
            return None, None, False
        payload = dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body
        return payload, len(payload), payload_digest(payload) == digest

    @F.arrow_udf("payload binary, payload_bytes long, complete boolean")
    def assembled(parts: pa.Array, total: pa.Array, digest: pa.Array, kinds: pa.Array) -> pa.Array:
        rows = []
        for part, length, mark, name in zip(parts.to_pylist(), total.to_pylist(),
                                            digest.to_pylist(), kinds.to_pylist()):
            rows.append(assemble([p["segment"] for p in part], [p["block"] for p in part], length,
                                 mark, name == "revisit"))
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), kind)] if rows else
            [pa.array([], f.type) for f in kind], fields=list(kind))

    pages = (read_records(spark, path).groupBy("record_id", "page_id").agg(
        F.max("record_type").alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("payload_digest").alias("payload_digest"), F.max("total_length").alias("total"),
        F.count("record_type").alias("copies"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"))
        .withColumn("p", assembled("parts", "total", "payload_digest", "record_type")))
    return pages.select("page_id", "record_type", "refers_to", "payload_digest", "p.*",
                        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("_")) \
        .drop("_")
