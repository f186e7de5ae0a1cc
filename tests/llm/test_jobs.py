"""The values that the entry points derive, worked out again from small tables of odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import jobs

TEXTS = {1: "one two\nthree\nfour", 2: None, 3: "", 4: "é ñ  x", 5: "same text", 6: "same text",
         7: "line\n" * 20, 50: "fifty words " * 25}


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = f"{scratch}/small-corpus"
    rows = [(i, text, ["en", "fr", None][i % 3], ["b", "a", None][i % 3], None if i == 4 else 9)
            for i, text in TEXTS.items()]
    frames = {
        "documents": spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars int"),
        "benchmark": spark.createDataFrame(
            [(9, "same TEXT"), (10, "fifty words fifty"), (11, "absent")], "item_id long, text string"),
        "embeddings": spark.createDataFrame(
            [(20 * i, [float(np.sin(3 * i + j)) for j in range(3)]) for i in range(8)]
            + [(1, None), (2, [float("nan"), 1.0, 1.0])], "vec_id long, embedding array<float>"),
        "pages": spark.createDataFrame(
            [(1, "http://A.example.net/en/x?q"), (2, "https://example.net/de/"), (3, "x"), (4, None),
             (5, "http://de.org#a/fr/"), (6, "http://example.com/de/"), (7, "http://www.org/fr/")],
            "page_id long, url string")}
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder, rows


def test_shard_digests(spark, tables):
    for r in jobs.shard_documents(spark, tables[0]).collect():
        text = TEXTS[r.doc_id]
        assert r["size"] == len((text or "").encode()) + 16
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))


def test_packed_digests(spark, tables):
    whole = Tokenizer.from_file(jobs.tokenizer_path())
    for r in jobs.pack_documents(spark, tables[0]).collect():
        ids = [*whole.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
        part = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(part))


def test_benchmark_digests(spark, tables):
    found = {r.doc_id: r for r in jobs.benchmark_overlap(spark, tables[0]).collect()}
    for doc_id, names in {5: "9", 6: "9", 50: "10", 1: ""}.items():
        assert found[doc_id].items_sha256 == hashlib.sha256(names.encode()).hexdigest()
        assert found[doc_id].contaminated == bool(names) and found[doc_id].n_items == len(names.split())


def test_held_out_documents(spark, tables):
    for r in jobs.predict_languages(spark, tables[0]).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_vector_scores(spark, tables):
    codes = {20 * i: [int(np.floor(np.float64(np.float32(np.sin(3 * i + j))) * 64)) for j in range(3)]
             for i in range(8)}
    rows = jobs.nearest_vectors(spark, tables[0]).collect()
    assert len(rows) == 8 * 7
    assert all(r.score == np.dot(codes[r.query_id], codes[r.vec_id]) for r in rows)


def test_page_verdicts(spark, tables):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.judge_pages(spark, tables[0]).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[2] == ("example.net", "/de/", "net/", "block")
    assert found[3][:3] == found[4][:3] == ("", "", None)
    assert found[5][:3] == ("de.org", "", None)
    assert found[6][2:] == ("example.com/de/", "block") and found[7][2:] == ("org/fr/", "allow")


def test_proofs_of_changed_documents(spark, tables):
    rows = {r[0]: r for r in tables[1]}
    for r in jobs.prove_documents(spark, tables[0]).collect():
        doc_id, text, lang, source, n_chars = rows[r.doc_id]
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
        assert r.leaf == hashlib.sha256("".join(fields).encode()).hexdigest()
        lost = "\n" in (text or "") and zlib.crc32(str(doc_id).encode()) % 2 == 0
        assert r.verified == (not lost) and len(r.proof_sha256) == 64


def test_mixed_sizes(spark, tables):
    found = jobs.mix_documents(spark, tables[0]).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in TEXTS.items()}
    assert {r.doc_id: r["size"] for r in found} == sizes
    assert abs(sum(r.taken for r in found) - 1.5 * sum(sizes.values())) <= 2


def test_whitened_figures(spark, tables):
    rows = jobs.whiten_embeddings(spark, tables[0]).collect()
    codes = np.array([[int(np.floor(np.float64(np.float32(np.sin(3 * i + j))) * 64)) for j in range(3)]
                      for i in range(8)])
    apart = ((8 * codes - codes.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r.vec_id, r.deviation) for r in rows} == {(20 * i, int(x)) for i, x in enumerate(apart)}
    assert {r.n for r in rows} == {8} and max(r.identity_error for r in rows) < 1e-8
