"""Delivered-file readers checked against a plain Python reading of the same lines."""

from __future__ import annotations

import csv
import re
import unicodedata

import pytest
from quayside.sources import deliveries


def _map_name(name: str) -> str:
    plain = "".join(ch for ch in unicodedata.normalize("NFD", name)
                    if not unicodedata.combining(ch))
    return plain.replace("º", "o").replace(" ", "_")


def _brute_force(con, pattern: str, columns: list[str], ints: dict[str, str]):
    rows = con.sql("SELECT path, line_no, line, received_at FROM file_lines").fetchall()
    files = {}
    for path, line_no, line, received in rows:
        files.setdefault(path, {"received": received, "lines": {}})["lines"][line_no] = line
    latest = {}
    for path, f in files.items():
        parts = path.split("/")
        name = parts[-1]
        if not re.fullmatch(pattern, name):
            continue
        key = ("/".join(parts[:-2]), name)
        if key not in latest or (f["received"], path) > latest[key]:
            latest[key] = (f["received"], path)
    out = []
    for _, path in latest.values():
        lines = files[path]["lines"]
        header = next(csv.reader([lines[1].lstrip("\ufeff")], delimiter=";"))
        names = [_map_name(h) for h in header]
        for no in sorted(lines):
            if no == 1 or lines[no] == "":
                continue
            fields = next(csv.reader([lines[no]], delimiter=";"))
            values = {n: (v if v != "" else None) for n, v in zip(names, fields)}
            row = [path, no, path.split("/")[-1], int(path.split("/")[-1][:4])]
            for c in columns[4:]:
                v = values.get(c)
                if c in ints and v is not None:
                    try:
                        v = int(v)
                    except ValueError:
                        v = None
                row.append(v)
            out.append(tuple(row))
    return out


def test_headers_are_matched_by_name(spark):
    # Made-up files: the second one reorders columns, adds one and starts with a BOM.
    lines = [
        ("b/x/a/2021Atracacao.txt", 1, "IDAtracacao;Data Chegada;Localidade", 1),
        ("b/x/a/2021Atracacao.txt", 2, '7;01/01/2021 00:00:00;"Sul; e mais"', 1),
        ("b/x/a/2022Atracacao.txt", 1, "\ufeffLocalidade;Nº do IMO;IDAtracacao", 1),
        ("b/x/a/2022Atracacao.txt", 2, 'Norte;"12""3";8', 1),
        ("b/x/a/2022Atracacao.txt", 3, "", 1),
        ("b/x/a/2023Atracacao.txt", 1, "Localidade;Data Chegada", 1),
        ("b/x/a/2023Atracacao.txt", 2, "Sul;x", 1),
        ("b/x/a/2021Atracacao.txt.bak", 1, "IDAtracacao", 1),
    ]
    df = spark.createDataFrame(lines, "path string, line_no bigint, line string, day int")
    df = df.selectExpr("path", "line_no", "line",
                       "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0,0,0,day) AS received_at")
    rows, rejected = deliveries.read_berthing_files(df)
    got = {r.IDAtracacao: r.asDict() for r in rows.collect()}
    assert got[7]["Localidade"] == "Sul; e mais" and got[7]["No_do_IMO"] is None
    assert got[8]["Localidade"] == "Norte" and got[8]["No_do_IMO"] == '12"3'
    assert [r.path for r in rejected.collect()] == ["b/x/a/2023Atracacao.txt"]
