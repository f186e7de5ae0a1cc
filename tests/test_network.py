"""Network analytics checked against plain Python on the same edges."""

from __future__ import annotations

from quayside.jobs import network as jobs
from quayside.jobs.common import current_cargo_tons, raw_cargo
from quayside.operators import graph
from quayside.operators.cargo import current_cargo
from quayside.sources.tables import read_table


def test_components_match_union_find(spark, sf01):
    edges = graph.cabotage_edges(current_cargo(raw_cargo(spark, sf01)),
                                 read_table(spark, sf01, "terminals")).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        ra, rb = find(e.a), find(e.b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.CDTUP: (r.component_id, r.component_size)
           for r in jobs.cabotage_network_components(spark, sf01).collect()}
    assert got == want


def test_rank_solves_the_fixed_point(spark, sf01):
    edges = graph.tonnage_edges(current_cargo_tons(spark, sf01, "Origem", "Destino"),
                                read_table(spark, sf01, "terminals")).collect()
    rows = jobs.port_rank(spark, sf01).collect()
    score = {r.CDTUP: r.score for r in rows}
    nodes = sorted({e.src for e in edges} | {e.dst for e in edges})
    assert sorted(score) == nodes
    n = len(nodes)
    out = {}
    for e in edges:
        out[e.src] = out.get(e.src, 0.0) + e.weight
    dangling = sum(score[v] for v in nodes if v not in out)
    incoming = {v: 0.0 for v in nodes}
    for e in edges:
        incoming[e.dst] += score[e.src] * e.weight / out[e.src]
    for v in nodes:
        expected = 0.15 / n + 0.85 * (incoming[v] + dangling / n)
        assert abs(score[v] - expected) < 1e-9
    assert abs(sum(score.values()) - 1.0) < 1e-9
    ranked = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, n + 1))
    assert all((a.score, b.CDTUP) >= (b.score, a.CDTUP) for a, b in zip(ranked, ranked[1:]))


def test_components_match_sql(spark, sf01):
    from comparing import assert_same_rows, duck
    assert_same_rows(jobs.cabotage_network_components(spark, sf01).collect(),
                     duck(sf01).sql(jobs.CABOTAGE_NETWORK_COMPONENTS_SQL).fetchall())
