"""Medians of several levels learned in one pass, and what waits are predicted from."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from quayside.operators import medians, models


def test_medians_of_every_level(spark, monkeypatch):
    rows = [(i, "ab"[i % 2] if i % 5 else None, i % 3, float(i * 7 % 31) if i % 11 else None)
            for i in range(200)]
    levels = [["kind", "size"], ["size"], []]
    groups = defaultdict(list)
    for _, kind, size, value in rows:
        for i, key in enumerate([(kind, size), (size,), ()]):
            if value is not None:
                groups[(i, key)].append(value)
    frame = spark.createDataFrame(rows, "id bigint, kind string, size int, value double")
    for most in (1_000, 0):  # broadcast and shuffled
        monkeypatch.setattr(medians, "BROADCAST_ROWS", most)
        learned = medians.level_medians(frame, levels, [{"usual": F.col("value")}] * 3)
        told = medians.with_level_medians(frame, learned, levels, "m").collect()
        assert len(told) == len(rows)
        for r in told:
            for i, key in enumerate([(r.kind, r.size), (r.size,), ()]):
                values = sorted(groups[(i, key)])
                assert (r[f"m{i}"].n, r[f"m{i}"].usual) == (len(values), values[(len(values) - 1) // 2])


def test_nothing_after_an_arrival_changes_its_features(spark):
    # Made-up calls at one terminal: (id, arrival day, berthing day or None).
    def features(calls):
        rows = [(i, "T1", dt.datetime(2022, 1, a), b and dt.datetime(2022, 1, b), b and (b - a) * 86_400)
                for i, a, b in calls]
        frame = spark.createDataFrame(rows, "IDAtracacao bigint, CDTUP string, Data_Chegada timestamp_ntz, "
                                            "Data_Atracacao timestamp_ntz, TEsperaAtracacao_s bigint")
        return {r.IDAtracacao: r.queue_3 for r in models.wait_examples(frame).collect()}

    early = features([(1, 1, 9), (2, 2, 20), (3, 3, 4), (4, 5, 8)])
    late = features([(1, 1, 28), (2, 2, None), (3, 3, 4), (4, 5, 6)])
    assert early[4] == late[4] == 4  # two vessels wait: log2(2 + 1) * 3, rounded down
    assert early[3] == late[3] and early[1] == late[1] == 0
