"""Dependencies between columns, shifts in waiting level and served arrivals, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from comparing import assert_same_rows

from quayside.operators import dependencies
from quayside.operators.level_shifts import best_cuts


def _plain_dependencies(rows, names):
    def exceptions(*columns):
        groups = defaultdict(Counter)
        for row in rows:
            groups[tuple(row[c] for c in columns[:-1])][row[columns[-1]]] += 1
        return sum(sum(g.values()) - max(g.values()) for g in groups.values())

    found, limit = [], len(rows) / 100
    alone = {(a, c) for a in names for c in names if a != c and exceptions(a, c) <= limit}
    found += [(a, None, c, exceptions(a, c)) for a, c in alone]
    for a, b in combinations(sorted(names), 2):
        for c in set(names) - {a, b}:
            if not {(a, c), (b, c)} & alone and exceptions(a, b, c) <= limit:
                found.append((a, b, c, exceptions(a, b, c)))
    return found


@pytest.mark.parametrize("first_look", [1, 20])
def test_dependencies_match_a_plain_count(spark, monkeypatch, first_look):
    monkeypatch.setattr(dependencies, "FIRST_LOOK", first_look)
    monkeypatch.setattr(dependencies, "COUNTED_TOGETHER", 7)
    rng = random.Random(7)
    rows = []
    for i in range(600):
        terminal, month = rng.randint(0, 9), rng.choice([None, 1, 2])
        state = "x" if i % 150 == 0 else "abc"[terminal % 3]
        rows.append({"terminal": terminal, "state": state, "month": month,
                     "price": terminal * (month or 7), "note": rng.choice(["", None, "n"])})
    frame = spark.createDataFrame([tuple(r.values()) for r in rows],
                                  "terminal int, state string, month int, price int, note string")
    found = dependencies.column_dependencies(frame.repartition(3)).collect()
    wanted = _plain_dependencies(rows, list(rows[0]))
    assert_same_rows(found, wanted)
    assert ("month", "terminal", "price", 0) in wanted and ("terminal", None, "state", 4) in wanted
    assert dependencies.column_dependencies(frame.limit(0)).collect() == []


def test_few_combinations_are_counted_in_full(spark, monkeypatch):
    counted, count = [], dependencies._exceptions

    def noted(hashes, tries):
        counted.append((hashes.count(), set(tries)))
        return count(hashes, tries)

    monkeypatch.setattr(dependencies, "_exceptions", noted)
    # One row in twelve breaks the rule that a determines b.
    frame = spark.range(6000).selectExpr("id % 10 a", "IF(id % 12 = 0, id, id % 10) b")
    assert [tuple(r) for r in dependencies.column_dependencies(frame).collect()] == [
        ("b", None, "a", 0)]
    in_full = [tries for n, tries in counted if n == 6000]
    assert (0, 0, 1) in counted[0][1] and (0, 0, 1) not in set().union(*in_full)


def _every_cut(months, n_runs):
    """The best of all cuts into so many runs, found by trying each."""
    best = None
    for inner in combinations(range(1, len(months)), n_runs - 1):
        begins = [0, *inner]
        ends = [*inner, len(months)]
        deviation = 0
        for start, end in zip(begins, ends):
            after = months[end][0] if end < len(months) else months[-1][0] + 1
            if n_runs > 1 and after - months[start][0] < 6:
                break
            waits = [w for _, month in months[start:end] for w in month]
            deviation += sum(w * w for w in waits) - sum(waits) ** 2 / len(waits)
        else:
            if best is None or deviation < best[1] - 1e-6:
                best = begins, deviation
    return best


def test_cuts_match_an_exhaustive_search():
    rng = random.Random(8)
    for _ in range(60):
        numbers = sorted(rng.sample(range(40), rng.randint(1, 20)))
        months = [(m, [rng.choice([0, 10, 10, 500]) for _ in range(rng.randint(1, 3))]) for m in numbers]
        found = {len(b): (b, float(d)) for b, d in best_cuts(
            [(m, len(w), sum(w), sum(x * x for x in w)) for m, w in months])}
        for n_runs in range(1, 5):
            wanted = _every_cut(months, n_runs)
            assert (n_runs in found) == (wanted is not None)
            if wanted:
                assert found[n_runs][0] == wanted[0] and abs(found[n_runs][1] - wanted[1]) < 1e-6
