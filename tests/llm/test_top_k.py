"""Exact search against all inner products, with ties, equal vectors and several shards and blocks."""

from __future__ import annotations

import numpy as np
import pytest

from campaignlens.llm import top_k


def plain_top_k(vectors: dict[int, list[float]], queries: list[int], k: int) -> list[tuple[int, int, int, int]]:
    found = []
    for query in queries:
        scores = [(-int(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])]
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("spread", [2, 300])
def test_against_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 300)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(spread)
    vectors = {i: draw.integers(-spread, spread, 8).astype(float).tolist() for i in range(1_000)}
    vectors |= {i: vectors[0] for i in range(1_000, 1_350)}  # a large group of copies
    vectors |= {2_000: [1.0, 2.0], 2_050: [3.0, 4.0], 2_100: [0.0] * 8}
    rows = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    found = top_k.top_k(rows, rows.where("id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, found)) == plain_top_k(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_unusable_vectors_take_no_part(spark):
    values = [[1.0, 2.0], [1.0, None], None, [float("nan"), 1.0], [float("inf"), 1.0], [], [2.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(values)), "id long, vector array<double>")
    assert sorted(map(tuple, top_k.top_k(rows, rows, 5).collect())) == [(0, 1, 6, 6), (6, 1, 0, 6)]
    assert top_k.top_k(rows.where("id < 0"), rows.where("id < 0"), 5).count() == 0
