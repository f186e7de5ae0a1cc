from __future__ import annotations

from collections import defaultdict

from quayside.llm.sharding import shard_by_bytes


def _loads(rows):
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes, homes


def test_shards_have_equal_bytes_and_gapless_slots(documents):
    rows = shard_by_bytes(documents(*["é" * (i % 90) for i in range(3000)]), 7).collect()
    sizes, _ = _loads(rows)
    mean = sum(sizes.values()) / 7
    assert sorted(sizes) == list(range(7))
    assert max(abs(s - mean) for s in sizes.values()) <= 2 * (0.002 * mean + 196)


def test_one_text_with_a_third_of_all_rows_is_spread(documents):
    texts = [f"text {i}" * 5 for i in range(1000)] + ["the same again" * 4] * 500
    sizes, homes = _loads(shard_by_bytes(documents(*texts), 10).collect())
    mean = sum(sizes.values()) / 10
    assert max(sizes.values()) <= 1.02 * mean + 80
    assert sum(len(h) > 1 for h in homes.values()) <= 9


def test_odd_rows(documents):
    frame = documents(None, "", "", (1, ""), "a", "b" * 500_000)
    rows = shard_by_bytes(frame, 4).collect()
    _loads(rows)
    assert len(rows) == 6
    assert rows[0].asDict().keys() == {"doc_id", "text", "lang", "score", "shard", "slot"}
    assert shard_by_bytes(frame.limit(0), 4).collect() == []
    assert {r.shard for r in shard_by_bytes(frame, 1).collect()} == {0}
