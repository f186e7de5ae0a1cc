"""Types, fates and published versions of delivered files, and waits with vessels still waiting."""

from __future__ import annotations

import heapq
from datetime import datetime, timedelta

import pytest
from comparing import assert_same_rows, duck
from pyspark.sql import functions as F

from quayside.jobs import berthing_stats, publishing
from quayside.operators import waiting
from quayside.operators.berth_capacity import serve_arrivals
from quayside.operators.berthings import parse_berthings
from quayside.plans.line_trace import line_fates
from quayside.plans.versions import publish, published_versions, read_version
from quayside.sources.deliveries import read_berthing_files


def test_readers_see_whole_versions_only(spark, scratch):
    location = f"{scratch}/published"

    def write(n, stop=False):
        def work(folder):
            spark.range(n).write.parquet(f"{folder}/a")
            if stop:
                raise KeyboardInterrupt
            spark.range(n + 1).write.parquet(f"{folder}/b")
        return work

    with pytest.raises(ValueError):
        read_version(spark, location, "a")
    assert publish(spark, location, write(3)) == 1
    under_way = read_version(spark, location, "a")
    with pytest.raises(KeyboardInterrupt):
        publish(spark, location, write(5, stop=True))
    assert read_version(spark, location, "a").count() == 3
    assert publish(spark, location, write(7)) == 2
    assert under_way.count() == 3 and read_version(spark, location, "b", 1).count() == 4
    assert [read_version(spark, location, name).count() for name in "ab"] == [7, 8]
    with pytest.raises(ValueError):
        read_version(spark, location, "a", 3)

    def overtaken(folder):
        write(1)(folder)
        publish(spark, location, write(9))
    with pytest.raises(Exception, match="(?i)exists"):
        publish(spark, location, overtaken)
    assert sorted(published_versions(spark, location)) == [1, 2, 3]
    assert read_version(spark, location, "a").count() == 9


def test_fates_of_lines(spark):
    """Invented lines with one case each."""
    lines = [("a/x/2021Atracacao.txt", 1, ["IDAtracacao;CDTUP", "1;a", "2;b", ""]),
             ("a/y/2021Atracacao.txt", 2, ["CDTUP;IDAtracacao", "a;1", "b;2", "b;2", "c;99999999999", "d;"]),
             ("b/x/2022Atracacao.txt", 1, ["IDAtracacao;CDTUP", "2;b"]),
             ("b/x/2022Carga.txt", 1, ["IDCarga;IDAtracacao", "5;1", "5;1", "x;1"]),
             ("b/x/2024Carga.txt", 1, ["IDCarga;IDAtracacao", "6;1", "y;1"]),
             ("b/x/notes.txt", 1, ["anything", "else"])]
    frame = spark.createDataFrame(
        [(path, i, line, datetime(2024, day, 1)) for path, day, rows in lines
         for i, line in enumerate(rows, 1)], "path string, line_no long, line string, received_at timestamp")
    calls = spark.createDataFrame([(1,), (2,)], "IDAtracacao int")
    cargo = spark.createDataFrame([(5,), (8,)], "IDCarga int")
    fates, differences = line_fates(frame, {"Atracacao": calls, "Carga": cargo})
    assert_same_rows(fates.collect(), [
        ("Atracacao", 2021, "superseded", 2), ("Atracacao", 2021, "bad_id", 2),
        ("Atracacao", 2021, "repeated", 2), ("Atracacao", 2021, "stored", 1),
        ("Atracacao", 2022, "stored", 1), ("Carga", 2022, "bad_id", 1), ("Carga", 2022, "repeated", 1),
        ("Carga", 2022, "stored", 1), ("Carga", 2024, "bad_id", 1), ("Carga", 2024, "no_berthing_file", 1)])
    assert [tuple(r) for r in differences.collect()] == [("Carga", 8, "warehouse")]


def test_lines_are_parsed_once(spark, capsys):
    frame = spark.createDataFrame(
        [("a/x/2021Atracacao.txt", i, line, datetime(2024, 1, 1)) for i, line in enumerate(
            ["IDAtracacao;CDTUP;UF", '1;"a;b";', "2;c", "x;;d"], 1)],
        "path string, line_no long, line string, received_at timestamp")
    rows = read_berthing_files(frame)[0].where(F.col("IDAtracacao").isNotNull()).select("IDAtracacao", "CDTUP", "UF")
    assert_same_rows(rows.collect(), [(1, "a;b", None), (2, "c", None)])
    rows.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "from_csv" in line]
    assert steps and all(line.count("from_csv") == 1 for line in steps)
    calls, cargo = (spark.createDataFrame([], f"{key} int") for key in ("IDAtracacao", "IDCarga"))
    line_fates(frame, {"Atracacao": calls, "Carga": cargo})[0].explain()
    assert "from_csv" not in capsys.readouterr().out


def test_all_delivered_lines_are_accounted_for(spark, sf001):
    found = publishing.trace_delivered_lines(spark, sf001).collect()
    total = duck(sf001).sql(r"""SELECT count(*) FROM file_lines WHERE line_no > 1 AND line <> ''
        AND regexp_full_match(path, '(.*/)?202[0-9](Atracacao|Carga)\.txt')""").fetchall()[0][0]
    assert sum(r.n_lines for r in found) == total and {r.fate for r in found} > {"superseded", "stored"}


def _calls(spark, rows):
    """Parsed port calls from (terminal, arrival, berthing, unberthing), in hours after a fixed time."""
    def text(hours):
        return None if hours is None else (datetime(2022, 12, 1) + timedelta(hours=hours)).strftime(
            "%d/%m/%Y %H:%M:%S")
    return parse_berthings(spark.createDataFrame(
        [(i, t, text(a), text(b), None, None, text(c), "2022Atracacao.txt") for i, (t, a, b, c) in enumerate(rows)],
        "IDAtracacao long, CDTUP string, Data_Chegada string, Data_Atracacao string, Data_Inicio_Operacao string, "
        "Data_Termino_Operacao string, Data_Desatracacao string, source_file string"))


def test_wait_curve_by_hand(spark):
    end = 31 * 24  # hours until the report
    calls = _calls(spark, [
        ("a", 0, 1, 2), ("a", 0, 2, 5), ("a", 10, 12, None), ("a", 20, 30, 31), ("a", end - 1, None, None),
        ("a", end - 5, end + 1, None), ("a", 0, None, 9), ("a", end, end + 1, None), ("b", end - 3, None, None)])
    assert_same_rows(waiting.wait_curve(calls).collect(), [
        ("a", 3600, 6, 1, 5 / 6), ("a", 7200, 4, 2, 5 / 12), ("a", 36000, 1, 1, 0.0)])


def test_wait_curve_matches_sql(spark, sf001):
    assert_same_rows(berthing_stats.wait_curve_with_open_calls(spark, sf001).collect(),
                     duck(sf001).sql(waiting.WAIT_CURVE_SQL).fetchall())


def test_served_arrivals(spark):
    rows = [("a", i // 3, i // 3 + i % 4, i // 3 + i % 4 + 5 + i % 7) for i in range(200)]
    rows += [("a", 5, 9, 8), ("a", None, 1, 2), ("none", 1, 2, 3), ("b", 0, 4, 6), ("b", 1, 1, 1)]
    berths = spark.createDataFrame([("a",)] * 3 + [("b",), ("idle",)], "CDTUP string")
    found = {r.CDTUP: tuple(r)[1:] for r in serve_arrivals(_calls(spark, rows), berths).collect()}

    def waits(n_berths):
        free, total = [0] * n_berths, 0
        for _, arrival, berthed, left in rows[:200]:
            start = max(arrival, heapq.heappop(free))
            heapq.heappush(free, start + left - berthed)
            total += start - arrival
        return total * 3600 / 200
    assert found == {"a": (3, 200, pytest.approx(1.5 * 3600), pytest.approx(waits(3)), pytest.approx(waits(4))),
                     "b": (1, 2, 7200.0, 1800.0, 0.0)}
