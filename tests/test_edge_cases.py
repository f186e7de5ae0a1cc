"""Edge cases of archives, partial exports and header-only files (all rows made up)."""

from __future__ import annotations

import io
import zipfile

from quayside.operators.berthings import DURATION_NAMES, parse_berthings, seconds_column
from quayside.operators.cargo import enrich_cargo
from quayside.sources.archives import extract_zip_text


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buffer.getvalue()


def test_first_txt_member_in_archive_order(spark):
    archives = [
        ("ordered.zip", _zip([("readme.md", b"x"), ("b.txt", b"b1\r\nb2\n"), ("a.txt", b"a\n")])),
        ("upper.zip", _zip([("DATA.TXT", b"x\n")])),
        ("escape.zip", _zip([("../x.txt", b"x\n")])),
        ("absolute.zip", _zip([("/etc/x.txt", b"x\n")])),
        ("broken.zip", _zip([("a.txt", b"y" * 500)])[:60]),
        ("empty.zip", _zip([("e.txt", b"")])),
    ]
    df = spark.createDataFrame(archives, "url string, content binary")
    rows = extract_zip_text(df).collect()
    ok = [(r.member, r.line_no, r.line) for r in rows if r.status == "ok"]
    assert ok == [("b.txt", 1, "b1"), ("b.txt", 2, "b2")]
    status = {r.archive: r.status for r in rows if r.status != "ok"}
    assert status == {"upper.zip": "no_member", "escape.zip": "unsafe_member",
                      "absolute.zip": "unsafe_member", "broken.zip": "error",
                      "empty.zip": "empty_member"}


def test_missing_timestamp_columns_leave_their_durations_out(spark):
    df = spark.createDataFrame(
        [(1, "01/01/2021 00:00:00", "01/01/2021 02:00:00", "2021Atracacao.txt")],
        "IDAtracacao bigint, Data_Atracacao string, Data_Desatracacao string, "
        "source_file string")
    parsed = parse_berthings(df)
    present = {n for n in DURATION_NAMES if seconds_column(n) in parsed.columns}
    assert present == {"TAtracado"}
    assert parsed.collect()[0][seconds_column("TAtracado")] == 7200


def test_berthings_without_operation_start_give_null_months(spark):
    berthings = spark.createDataFrame([(1, "2021Atracacao.txt")],
                                      "IDAtracacao bigint, source_file string")
    cargo = spark.createDataFrame([(10, 1, "2021Carga.txt")],
                                  "IDCarga bigint, IDAtracacao bigint, source_file string")
    enriched, _ = enrich_cargo(cargo, berthings)
    row = enriched.collect()[0]
    assert (row.Ano_Inicio_Operacao, row.Mes_Inicio_Operacao) == (None, None)
