"""Properties of the bucketed and segmented algorithms, checked against direct computation
on random calls that crowd one terminal, one berth and one vessel (made-up data)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.functions.timestamps import format_duration, parse_duration
from quayside.operators import intervals

START = dt.datetime(2021, 3, 1)

call = st.tuples(
    st.integers(0, 4 * 86400),          # arrival offset (seconds)
    st.integers(0, 3 * 86400),          # wait to berth
    st.integers(-3600, 3 * 86400),      # time at berth (negative: unberthed before berthing)
    st.sampled_from(["B1", "B1", "B1", "B2"]),
    st.sampled_from(["1234567", "1234567", "7654321", None]),
)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, calls):
    rows = []
    for i, (arrive, wait, stay, berth, imo) in enumerate(calls):
        a = START + dt.timedelta(seconds=arrive)
        b = a + dt.timedelta(seconds=wait)
        u = b + dt.timedelta(seconds=stay)
        rows.append((i + 1, "T1", berth, imo, a, b, u))
    return spark.createDataFrame(
        rows, "IDAtracacao bigint, CDTUP string, IDBerco string, No_do_IMO string, "
              "Data_Chegada timestamp_ntz, Data_Atracacao timestamp_ntz, "
              "Data_Desatracacao timestamp_ntz")


@SETTINGS
@given(st.lists(call, min_size=1, max_size=25))
def test_sweeps_match_direct_counts(spark, calls):
    df = _frame(spark, calls)
    rows = df.collect()
    spans = [(r.IDAtracacao, r.IDBerco, r.Data_Atracacao, r.Data_Desatracacao) for r in rows
             if r.Data_Desatracacao > r.Data_Atracacao]
    # overlapping pairs
    want = set()
    for i, bi, si, ei in spans:
        for j, bj, sj, ej in spans:
            if i < j and bi == bj and max(si, sj) < min(ei, ej):
                want.add((bi, i, j, int((min(ei, ej) - max(si, sj)).total_seconds())))
    got = {tuple(r) for r in intervals.berth_overlaps(df).collect()}
    assert got == want
    # peak concurrency per day: the depth is highest at some interval start within the day
    peaks = {}
    for _, _, s, e in spans:
        day = s.date()
        while dt.datetime.combine(day, dt.time()) < e:
            d0 = dt.datetime.combine(day, dt.time())
            t = max(s, d0)
            depth = sum(1 for _, _, s2, e2 in spans if s2 <= t < e2)
            peaks[day] = max(peaks.get(day, 0), depth)
            day += dt.timedelta(days=1)
    got_peaks = {r.day: r.peak_vessels for r in intervals.max_concurrent_vessels(df).collect()}
    assert got_peaks == peaks
    # queue at arrival
    queue = {}
    for r in rows:
        t = r.Data_Chegada
        queue[r.IDAtracacao] = sum(1 for o in rows if o.IDAtracacao != r.IDAtracacao
                                   and o.Data_Chegada <= t < o.Data_Atracacao)
    got_queue = {r.IDAtracacao: r.queue_length
                 for r in intervals.waiting_queue_at_arrival(df).collect()}
    assert got_queue == queue


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10 ** 9), min_size=1, max_size=40))
def test_duration_text_round_trip(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    out = df.select("s", parse_duration(format_duration("s")).alias("back")).collect()
    assert all(r.s == r.back for r in out)


@SETTINGS
@given(st.lists(call, min_size=1, max_size=25), st.integers(0, 12 * 3600))
def test_idle_gaps_match_merged_calls(spark, calls, min_gap):
    df = _frame(spark, calls)
    spans = sorted((r.IDBerco, r.Data_Atracacao, r.Data_Desatracacao) for r in df.collect()
                   if r.Data_Desatracacao > r.Data_Atracacao)
    want = set()
    busy_until = {}
    for berth, s, e in spans:
        if berth in busy_until and busy_until[berth] < s:
            gap = int((s - busy_until[berth]).total_seconds())
            if gap >= min_gap:
                want.add((berth, busy_until[berth], s, gap))
        busy_until[berth] = max(busy_until.get(berth, e), e)
    got = {tuple(r) for r in intervals.berth_idle_gaps(df, min_gap).collect()}
    assert got == want


version = st.tuples(
    st.sampled_from([1, 1, 2]),                                           # IDAtracacao
    st.sampled_from(["2021Atracacao.txt", "2022Atracacao.txt", "x.txt"]),   # source_file
    st.sampled_from([None, "01/02/2021 00:00:00", "01/02/2021 00:00:00 ", "31/06/2021 00:00:00",
                     "02/01/2021 00:00:00", "n/a"]),                          # Data_Desatracacao
    st.sampled_from([None, "B1", "B2"]),                                    # IDBerco
    st.sampled_from([None, "a", "b"]),                                      # Localidade
    st.sampled_from([None, "x", "y"]),                                      # a column not analysed
)


def _rule_key(row):
    import re
    ident, source, unberthed, berth, label, other = row
    year = re.search(r"([0-9]{4})", source)
    text = unberthed.strip(" ") if unberthed else None
    parsed = None
    if text and re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        try:
            parsed = dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
        except ValueError:
            parsed = None

    def low(v):
        return (0,) if v is None else (1, v)

    as_text = [str(ident), source, unberthed, berth, label, other]
    return (low(int(year.group(1)) if year else None), low(parsed), low(unberthed),
            tuple(low(v) for v in as_text))


@SETTINGS
@given(st.lists(version, min_size=1, max_size=12))
def test_current_version_rule(spark, rows):
    from quayside.operators.berthings import current_berthings, current_berthings_projected
    df = spark.createDataFrame(rows, "IDAtracacao bigint, source_file string, "
                                     "Data_Desatracacao string, IDBerco string, "
                                     "Localidade string, Other string")
    want = {}
    for row in rows:
        if row[0] not in want or _rule_key(row) > _rule_key(want[row[0]]):
            want[row[0]] = row
    whole = {r.IDAtracacao: tuple(r)[:6] for r in current_berthings(df).collect()}
    assert whole == want
    cols = ["IDAtracacao", "IDBerco", "Localidade"]
    projected = {r.IDAtracacao: tuple(r) for r in
                 current_berthings_projected(df, cols).collect()}
    assert projected == {k: (v[0], v[3], v[4]) for k, v in want.items()}


stamp = st.tuples(st.integers(0, 32), st.integers(0, 13), st.integers(1999, 2025),
                  st.integers(0, 24), st.integers(0, 60), st.integers(0, 60),
                  st.sampled_from(["", " ", "  "]), st.sampled_from(["", " ", "\t"]),
                  st.booleans())


def _render(t):
    d, m, y, hh, mm, ss, left, right, short_day = t
    day = str(d) if short_day else f"{d:02d}"
    return f"{left}{day}/{m:02d}/{y:04d} {hh:02d}:{mm:02d}:{ss:02d}{right}"


def _expected(text):
    import re
    body = text.strip(" ")
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", body):
        return None
    try:
        return dt.datetime.strptime(body, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=20, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stamp, min_size=1, max_size=60))
def test_timestamp_parse_is_strict(spark, stamps):
    from quayside.functions.timestamps import parse_export_timestamp
    texts = [_render(t) for t in stamps]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_export_timestamp("t").alias("p")).collect()]
    assert got == [_expected(t) for t in texts]


cell = st.one_of(st.just(""), st.text(alphabet='ab ;"ç', min_size=1, max_size=6))


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.permutations(["IDAtracacao", "Data Chegada", "Localidade",
                                           "Nº do IMO"]),
                          st.lists(st.tuples(st.integers(1, 99), cell, cell, cell),
                                   min_size=0, max_size=4)),
                min_size=1, max_size=3))
def test_reader_aligns_quoted_fields_by_header(spark, files):
    import csv
    import io

    from quayside.sources.deliveries import read_berthing_files

    def render(fields):
        out = io.StringIO()
        csv.writer(out, delimiter=";", quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(
            fields)
        return out.getvalue()

    lines, want = [], set()
    for n, (order, rows) in enumerate(files):
        path = f"b/x/a/202{n}Atracacao.txt"
        lines.append((path, 1, ";".join(order)))
        for i, (ident, chegada, local, imo) in enumerate(rows):
            values = {"IDAtracacao": str(ident), "Data Chegada": chegada, "Localidade": local,
                      "Nº do IMO": imo}
            lines.append((path, i + 2, render([values[c] for c in order])))
            want.add((path, i + 2, ident, chegada or None, local or None, imo or None))
    df = spark.createDataFrame(lines, "path string, line_no bigint, line string").selectExpr(
        "*", "timestamp_ntz'2024-01-15 00:00:00' AS received_at")
    rows, _ = read_berthing_files(df)
    got = {(r.path, r.line_no, r.IDAtracacao, r.Data_Chegada, r.Localidade, r.No_do_IMO)
           for r in rows.collect()}
    assert got == want
