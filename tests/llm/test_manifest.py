from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(leaves):
    """The top, and for each leaf its siblings, level by level."""
    level, members = list(leaves), [[i] for i in range(len(leaves))]
    proofs = [""] * len(leaves)
    while len(level) > 1:
        above, joined = [], []
        for i in range(0, len(level), 3):
            run = level[i:i + 3]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    proofs[leaf] += "".join(run[:j] + run[j + 1:])
            above.append(_h(*run))
            joined.append([leaf for m in members[i:i + 3] for leaf in m])
        level, members = above, joined
    return level[0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 13, 26, 27, 28, 80, 81])
@pytest.mark.parametrize("more", [0, 2])
def test_nodes_stand_where_their_position_says(leaves, more):
    levels = manifest.height(leaves) + more
    row = [_h(str(i)) for i in range(leaves)]
    log = manifest.append_nodes(row, levels)
    seen = set()
    for level in range(levels + 1):
        for index, node in enumerate(row):
            at = manifest.position(level, index, leaves)
            assert log[at] == node
            seen.add(at)
        row = [_h(*row[i:i + 3]) for i in range(0, len(row), 3)]
    assert seen == set(range(len(log)))


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rng = random.Random(4)
    rows = [(rng.choice([None, i, i, i]), rng.choice(["a", "a", "b", "é", None, ""]),
             rng.choice([None, "", f"text é {i}", "same\nlines"])) for i in range(60)]
    rows += [rows[0]] * 3 + [(5, "alone", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string") \
        .withColumn("tree", F.lit(1)).withColumn("leaf", F.lit("clash")).repartition(4)
    changed = F.translate("text", "\n", "")
    found = manifest.build_manifest(
        frame, manifest.leaf_digest("doc_id", "source", "text"),
        manifest.leaf_digest("doc_id", "source", changed)).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(row), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    tops = [_plain_tree([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in names]
    root, upper = _plain_tree([top for top, _ in tops])
    wanted = []
    for name, (top, proofs), above in zip(names, tops, upper):
        for (_, _, leaf, row), proof in zip(sorted(groups[name], key=lambda x: x[:3]), proofs):
            wanted.append((str(row[0]), str(name), leaf, top, root, proof + above,
                           "\n" not in (row[2] or "")))
    assert sorted((str(r.doc_id), str(r.source), r.leaf, r.subroot, r.root,
                   r.proof.replace("*", "").replace(",", ""), r.folded_root == r.root)
                  for r in found) == sorted(wanted)


def test_one_document_and_none(spark):
    frame = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, text string")
    row = manifest.build_manifest(frame, manifest.leaf_digest("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _h("1:x") and row.proof == ""
    assert manifest.build_manifest(frame.limit(0), manifest.leaf_digest("text")).collect() == []
