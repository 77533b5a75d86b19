"""Shards against the best contiguous partition found by trying all cuts."""

from __future__ import annotations

import functools
import random
import zlib

import numpy as np

from campaignlens.llm.shards import assign_shards, minimax_cuts, shard_of_groups, write_shards


def best_capacity(sizes: list[int], shards: int) -> int:
    @functools.cache
    def best(start: int, left: int) -> int:
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:end]), best(end, left - 1)) for end in range(start, len(sizes) + 1))

    return best(0, shards)


def test_smallest_capacity():
    draw = random.Random(2)
    for _ in range(60):
        sizes = [draw.randint(1, 40) for _ in range(draw.randint(1, 12))]
        shards = draw.randint(1, 5)
        capacity, ends = minimax_cuts(np.array(sizes), shards)
        assert capacity == best_capacity(sizes, shards)
        assert len(ends) <= shards and ends[-1] == len(sizes)
        held = [sum(sizes[a:b]) for a, b in zip([0, *ends], ends)]
        assert max(held) <= capacity and ends == sorted(ends)
        assert sum(map(bool, held)) == min(shards, len(sizes))


def test_shards_are_even_beside_large_groups():
    draw = np.random.default_rng(7)
    sizes = draw.integers(50, 150, 16_000)
    for large in ([], [sizes.sum() // 3], [sizes.sum() // 15, sizes.sum() // 20]):
        groups = np.insert(sizes, [5_000] * len(large), large)
        shard = shard_of_groups(groups, 40)
        held = np.bincount(shard, weights=groups, minlength=40)
        alone = shard[5_000 : 5_000 + len(large)]
        others = np.delete(held, alone)
        assert sorted(held[alone]) == sorted(large)
        assert others.max() < 1.02 * others.min()


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark, tmp_path):
    """A third of the rows are copies of one text."""
    texts = ["copy" if i % 3 == 0 else None if i == 1 else "é" * (i % 50) + str(i) for i in range(3_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assigned = assign_shards(docs, 10)
    rows = assigned.collect()
    assert len(rows) == 3_000
    slots: dict[int, list[int]] = {}
    places: dict[str, set[int]] = {}
    weight: dict[int, int] = {}
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        slots.setdefault(row["shard"], []).append(row["slot"])
        places.setdefault(texts[row["doc_id"]] or "", set()).add(row["shard"])
        weight[row["shard"]] = weight.get(row["shard"], 0) + row["size"]
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert max(map(len, places.values())) == 1
    assert max(weight.values()) <= 1.2 * max(sum(weight.values()) / 10, 1_000 * 20)
    write_shards(docs, assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    assert sorted(map(tuple, written)) == sorted((row["doc_id"], row["shard"]) for row in rows)
