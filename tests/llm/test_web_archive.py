from __future__ import annotations

import os

import pytest

from quayside.llm.web_archive import (chunked, dechunked, page_records, payload_digest,
                                      read_archives, write_archives)

DATE = "2024-05-06T07:08:09Z"


@pytest.mark.parametrize("size", [0, 1, 4096, 4097, 100_000])
def test_transfer_framing_round_trip(size):
    payload = os.urandom(size)
    assert dechunked(chunked(payload)) == payload


def test_framing_with_extensions_and_trailers():
    assert dechunked(b"3;name=x\r\nabc\r\n0\r\nExpires: 0\r\n\r\n") == b"abc"


def test_pages_come_back_whole(spark, scratch):
    big = "WARC/1.1\r\n\r\n" + "é" * 200_000
    pages = {1: "<p>a</p>", 2: "<p>a</p>", 9: "<p>a</p>", 3: None, 4: "", 5: big, 6: big + "x"}
    frame = spark.createDataFrame([(i, h, "x") for i, h in pages.items()],
                                  "page_id bigint, html string, payload string").repartition(3)
    write_archives(frame, f"{scratch}/archives")
    found = {r.page_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert sorted(found) == sorted(pages)
    refers = {1: 9, 2: 9, 3: 4}
    for i, html in pages.items():
        payload, r = (html or "").encode(), found[i]
        assert r.complete and r.payload_bytes == len(payload)
        assert r.payload_digest == payload_digest(payload)
        assert r.refers_to == refers.get(i)
        assert r.record_type == ("revisit" if i in refers else "response")
        assert r.payload == (None if i in refers else payload)


def test_small_payloads_are_stored_again_if_asked(spark, scratch):
    frame = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abcd"), (4, "abcd")],
                                  "page_id bigint, html string")
    write_archives(frame, f"{scratch}/archives-small", revisit_bytes=3)
    found = read_archives(spark, f"{scratch}/archives-small").collect()
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 3: 4, 4: None}


def test_missing_segment_is_noticed(spark, scratch):
    os.makedirs(f"{scratch}/archives-broken")
    with open(f"{scratch}/archives-broken/a.warc", "wb") as file:
        parts = list(page_records(1, b"x" * 100_000, None, DATE))
        assert len(parts) > 3
        file.write(b"\r\n\r\n".join([*parts[:1], *parts[2:], *page_records(2, b"ok", None, DATE)]))
    found = {r.page_id: (r.complete, r.payload)
             for r in read_archives(spark, f"{scratch}/archives-broken").collect()}
    assert found == {1: (False, None), 2: (True, bytearray(b"ok"))}


def test_no_pages(spark, scratch):
    frame = spark.createDataFrame([], "page_id bigint, html string")
    write_archives(frame, f"{scratch}/archives-none")
    assert read_archives(spark, f"{scratch}/archives-none").collect() == []


def test_pages_that_share_an_id_or_have_none(spark, scratch):
    pages = [(7, "a"), (7, "b" * 100_000), (7, "b" * 100_000), (None, "c"), (None, "d"), (3, "a")]
    frame = spark.createDataFrame(pages, "page_id bigint, html string")
    write_archives(frame, f"{scratch}/archives-shared")
    found = read_archives(spark, f"{scratch}/archives-shared").collect()
    assert all(r.complete for r in found)
    assert sorted((r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in found) == [
        (0, 1, 0), (0, 1, 0), (3, 1, 7), (7, 1, 0), (7, 100_000, 0), (7, 100_000, 0)]


def test_every_record_has_the_fields_that_archives_need():
    records = [*page_records(1, b"x" * 100_000, None, DATE), *page_records(2, b"x", 1, DATE)]
    assert len(records) > 3
    for record in records:
        fields = {line.split(b": ")[0] for line in record.partition(b"\r\n\r\n")[0].split(b"\r\n")[1:]}
        assert fields >= {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"Content-Length"}
