from __future__ import annotations

import random
from itertools import product

from quayside.llm.mixing import mix, route, share_out


def test_shares_stop_at_the_limit_and_the_rest_is_shared_anew():
    assert share_out({"a": 10, "b": 100, None: 100}, {"a": 5, "b": 2, None: 1}, 200, 2) == {
        "a": 20, "b": 120, None: 60}
    assert share_out({"a": 0}, {"a": 1}, 0, 2) == {"a": 0}


def test_flow_meets_the_targets_with_the_least_repetition():
    rng = random.Random(5)
    for _ in range(40):
        patterns = {("a",): rng.randint(0, 3), ("b",): rng.randint(0, 3), ("a", "b"): rng.randint(0, 3)}
        targets = {"a": rng.randint(0, 6), "b": rng.randint(0, 6)}
        given = route(patterns, targets, 2)

        def price(amounts):
            """Words missing from the targets, then words given again."""
            only_a, only_b, both = amounts
            missing = min(abs(targets["a"] - only_a - x) + abs(targets["b"] - only_b - both + x)
                          if only_a + x <= targets["a"] and only_b + both - x <= targets["b"] else 99
                          for x in range(both + 1))
            return missing, sum(max(0, n - size) for n, size in zip(amounts, patterns.values()))

        best = min(price(amounts) for amounts in product(*(range(2 * n + 1) for n in patterns.values())))
        assert price(tuple(given.values())) == best


def test_sources_get_their_words(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([["a"], ["b"], ["b", "a"], [None], [], None]), rng.choice([None, 0, 1, 7, 90]), i)
            for i in range(400)]
    rows += [(None, ["a"], 5, 0)] * 3 + [(1000, ["b"], 100_000, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, sources array<string>, size int, taken int").repartition(5)
    sizes = {}
    for _, sources, size, _ in rows:
        key = tuple(sorted(set(sources or []), key=str))
        sizes[key] = sizes.get(key, 0) + (size or 0)
    targets = {"a": 1.5 * sizes[("a",)], "b": 20_000.0, None: sizes[(None,)] // 3}
    found = mix(frame, targets, 2, seed=3).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * (r["size"] or 0) for r in found)
    assert sum(r.taken for r in found) == sum(round(x) for x in targets.values())
    assert sum(r.taken for r in found if r.sources == [None]) == targets[None]
    assert sum(r.taken for r in found if not r.sources) == 0
    cut = [r for r in found if r["size"] and r.taken % r["size"]]
    assert len(cut) <= 4  # one for each set of sources

    def key(r):
        return str(r.doc_id), r.taken
    assert sorted(map(key, found)) == sorted(map(key, mix(frame.repartition(2), targets, 2, seed=3).collect()))
    assert sorted(map(key, found)) != sorted(map(key, mix(frame, targets, 2, seed=4).collect()))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, sources array<string>, size int")
    assert mix(frame, {"a": 5}).collect() == []
