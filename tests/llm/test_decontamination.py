from __future__ import annotations

import random
import re

import pytest

from quayside.llm.decontamination import drop_contaminated, find_contamination

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORDS, (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _brute(texts, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    found = []
    for doc_id, text in enumerate(texts):
        words, hit, names = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names_here := windows.get(tuple(words[i:i + size])):
                    names |= names_here
                    hit |= set(range(i, i + size))
        found.append((doc_id, len(words), len(hit), sorted(names)))
    return found


@pytest.fixture(scope="module")
def benchmark(spark):
    rng = random.Random(1)
    items = [(i, " ".join(rng.choices(["the", "of", "sea", "Wind", "été"], k=5 + 2 * i)))
             for i in range(12)]
    items += [(50, "Only three words"), (51, ""), (52, None), (53, items[9][1])]
    return spark.createDataFrame(items, "item_id bigint, text string"), items


@pytest.mark.parametrize("slop", [0, 2])
def test_hits_match_a_plain_search(documents, benchmark, slop):
    table, items = benchmark
    rng = random.Random(2)
    texts = [None, "", "..", "ONLY-three words only three", "the " * 50_000]
    for _ in range(60):
        filler = " ".join(rng.choices(["the", "of", "sea", "wind", "été", "ship"], k=60))
        texts.append(filler + ", " + (rng.choice(items)[1] or "") + "! " + filler)
    rows = find_contamination(documents(*texts), table, slop=slop).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == _brute(texts, items)


def test_passages_are_found_among_many_different_words(spark, documents):
    filler = " ".join(f"w{i}" for i in range(60_000))
    item = " ".join(f"w{i}" for i in range(59_000, 59_990, 99))
    table = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    rows = find_contamination(documents(f"{filler} {item}", filler), table, slop=2).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in rows) == [
        (60_000, 0, []), (60_010, 10, [7])]


def test_words_a_little_off_their_place_are_near_matches(spark, documents):
    item = "one two three four five six seven eight nine ten"
    table = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    rows = find_contamination(
        documents(item, item.replace("five", "um five"), item.replace("five six", "six five"),
                  item.replace("five", "5")), table, slop=1).collect()
    assert [(r["items"], r.near_items) for r in sorted(rows)] == [
        ([7], []), ([], [7]), ([], [7]), ([], [])]


def test_contaminated_documents_go(spark, documents, benchmark):
    table, items = benchmark
    frame = documents("clean text", "before " + items[9][1] + " after", None, "clean text")
    kept = drop_contaminated(frame, table)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert kept.columns == frame.columns
    assert drop_contaminated(frame.limit(0), table).collect() == []
    assert drop_contaminated(frame, table.limit(0)).count() == 4


def test_rows_are_judged_by_their_text_when_ids_are_shared_or_missing(spark, documents):
    passage = "one two three four five six seven eight nine ten"
    frame = documents((None, "x " + passage), (None, "clean"), (5, passage), (5, "also clean"),
                      (5, "also clean"), (None, None))
    table = spark.createDataFrame([(None, passage), (None, "brief item"), (3, passage)],
                                  "item_id bigint, text string")
    kept = drop_contaminated(frame, table).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [
        (0, ""), (0, "clean"), (5, "also clean"), (5, "also clean")]
    found = find_contamination(frame, table).where("n_hit > 0").collect()
    assert [(r.n_hit, r["items"]) for r in found] == [(10, [3, None])] * 2


def test_many_windows_are_searched_in_parts(monkeypatch):
    import pyarrow as pa

    from quayside.llm import decontamination

    rng = random.Random(3)
    items = [(i, " ".join(rng.choices("abcd", k=14))) for i in range(30)]
    texts = pa.array([" ".join(rng.choices("abcd", k=3000))])
    numbers = pa.array([1], pa.int64())
    segment = decontamination._segment(numbers, numbers, texts, 10).to_pylist()[0]
    phrases = decontamination.Phrases(items, 4)
    whole = decontamination.find_phrases(segment, phrases, 0)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 7)
    parts = decontamination.find_phrases(segment, phrases, 0)
    assert sorted(zip(*whole)) == sorted(zip(*parts)) and len(whole[0]) > 100


def test_memory_does_not_follow_the_frequency_of_words():
    import tracemalloc

    import pyarrow as pa

    from quayside.llm import decontamination

    numbers = pa.array([1], pa.int64())
    segment = decontamination._segment(
        numbers, numbers, pa.array(["the " * 200_000]), 12).to_pylist()[0]
    phrases = decontamination.Phrases([(1, "the " * 30)], 10)
    tracemalloc.start()
    found = decontamination._documents(segment, phrases, 2).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(r["n_hit"], r["items"]) for r in found] == [(200_000, [1])]
    assert peak < 200 << 20


def test_index_is_stored_in_small_row_groups(spark, documents, tmp_path):
    import pyarrow.parquet as pq

    from quayside.llm import decontamination

    text = " ".join(f"w{i}" for i in range(700_000))
    decontamination.build_index(documents(*[text] * 12).coalesce(1), str(tmp_path / "index"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    sizes = [m.row_group(i).total_byte_size for m in files for i in range(m.num_row_groups)]
    assert sum(m.num_rows for m in files) == 12 and max(sizes) < 40 << 20
