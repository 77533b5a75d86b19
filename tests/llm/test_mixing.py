"""Mixes of sources: targets by weight, and copies that meet them."""

from __future__ import annotations

import math
import random

import pytest

from campaignlens.llm.mixing import copies

SCHEMA = "doc_id long, text string, source string"


def mixed(spark, docs):
    rows = copies(spark.createDataFrame(docs, SCHEMA)).collect()
    source = {doc_id: source for doc_id, _, source in docs}
    totals: dict[str | None, list[float]] = {}
    for row in rows:
        total = totals.setdefault(source[row["doc_id"]], [0, 0, row["target"]])
        total[0] += row["size"]
        total[1] += row["size"] * row["copies"]
    assert len(rows) == len(docs) and all(0 <= row["copies"] <= 3 for row in rows)
    return totals, rows


def test_targets_are_met(spark):
    """Source b holds most words; the small source a can take three times its size at most."""
    draw = random.Random(3)
    docs = []
    for i in range(3_000):
        source = "a" if i < 60 else "b" if i < 2_000 else None if i < 2_500 else "c"
        docs.append((i, "w " * draw.choice([1, 5, 40, 400 if i % 97 == 0 else 3]), source))
    totals, rows = mixed(spark, docs)
    size = {source: total[0] for source, total in totals.items()}
    left = sum(size.values()) - 3 * size["a"]
    assert totals["a"][2] == 3 * size["a"]
    # Weights 5, 2, 1 and again 5 for a, b, c and null.
    for source, weight in (("b", 2), ("c", 1), (None, 5)):
        wanted = min(3 * size[source], left * weight / 8)
        if all(left * w / 8 <= 3 * size[s] for s, w in (("b", 2), ("c", 1), (None, 5))):
            assert totals[source][2] == pytest.approx(wanted)
    assert sum(total[2] for total in totals.values()) == pytest.approx(sum(size.values()))
    for size_of, taken, target in totals.values():
        assert abs(taken - target) <= 0.01 * target + 5
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed(spark, docs)[1]))


def test_copies_are_rounded_rates(spark):
    """Every document gets its rate, rounded up or down; only large ones may make up for others' errors."""
    draw = random.Random(5)
    docs = [(i, "w " * draw.randint(1, 9), draw.choice("aaaaabbc")) for i in range(8_000)]
    totals, rows = mixed(spark, docs)
    assert all(math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) for row in rows)
    for size, taken, target in totals.values():
        assert abs(taken - target) <= 9


def test_equal_rows_and_a_source_of_one_long_document(spark):
    docs = [(1, "same text", "a")] * 3_000 + [(2, "w " * 60_000, "b"), (3, "w", "b"), (None, "no id", None)]
    totals, rows = mixed(spark, docs)
    assert len({row["copies"] for row in rows if row["doc_id"] == 1}) == 1
    assert totals["b"][1] in (60_000 * n + m for n in range(4) for m in range(4))


def test_odd_rows(spark):
    totals, rows = mixed(spark, [(1, None, "a"), (2, "", None), (3, " \n", "b"), (4, "one", "b"), (5, "one two", "b")])
    assert {row["doc_id"]: row["copies"] for row in rows if not row["size"]} == {1: 1, 2: 1, 3: 1}
    assert totals["b"][:2] == [3, 3]
    assert copies(spark.createDataFrame([], SCHEMA)).count() == 0
