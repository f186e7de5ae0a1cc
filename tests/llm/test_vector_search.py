from __future__ import annotations

import numpy as np
import pytest

from quayside.llm import vector_search


def _plain(vectors, k):
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids])
    rows = []
    for i in ids[ids % 5 == 0]:
        scores = points @ np.array(vectors[i])
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        rows += [(i, rank, ids[j], scores[j]) for rank, j in enumerate(order, 1)]
    return rows


@pytest.mark.parametrize("shard_rows,query_rows", [(10_000, 1_000), (150, 40)])
def test_neighbours_match_a_full_comparison(spark, monkeypatch, shard_rows, query_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-40, 40, 12).tolist() for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 1300)}  # a third are the same
    vectors[1300] = [0] * 12
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(2000, None, "x"), (2005, [1, None] * 6, "x"), (2010, [], "x"), (0, vectors[0], "x")]
    frame = spark.createDataFrame(rows, "vec_id bigint, codes array<bigint>, shard string")
    found = vector_search.nearest(frame, "vec_id % 5 = 0", k=20).collect()
    assert sorted(map(tuple, found)) == _plain(vectors, 20)


def test_fewer_vectors_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, -1]), (2, [5, 5, 5])],
                                  "vec_id bigint, codes array<bigint>")
    assert [tuple(r) for r in vector_search.nearest(frame, "vec_id = 0").collect()] == [(0, 1, 1, 1)]
    assert vector_search.nearest(frame.limit(0), "vec_id = 0").collect() == []


@pytest.mark.parametrize("shard_rows", [10_000, 4])
def test_very_low_scores_count(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    vectors = {i: [(-1) ** i * (40_000 + i), (-1) ** i * 40_000] for i in range(12)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id bigint, codes array<bigint>")
    found = vector_search.nearest(frame, "vec_id % 5 = 0", k=20).collect()
    assert sorted(map(tuple, found)) == _plain(vectors, 20)


def test_scores_of_very_long_vectors_are_exact():
    rng = np.random.default_rng(5)
    points = rng.integers(-3_000_000, 3_000_000, (1500, 8))
    row, found, score = vector_search.search(
        np.arange(1500), points.astype(float), np.arange(40), points[:40].astype(float),
        np.full(40, -np.inf), 20)
    scores = points[:40] @ points.T
    assert (score == scores[row, found]).all()
    scores[np.arange(40), np.arange(40)] = np.iinfo(np.int64).min
    for i in range(40):
        assert sorted(score[row == i]) == sorted(scores[i])[-20:]
    with pytest.raises(ValueError):
        vector_search.search(np.arange(2), np.full((2, 2), 1e9), np.arange(1), np.full((1, 2), 1e9),
                             np.full(1, -np.inf), 1)
