"""Repeated passages against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.llm import repeats


def plain_repeats(texts: list[str | None], length: int) -> list[tuple[int, bytes, int]]:
    """(bytes, kept bytes, removed runs) of each text."""
    coded = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in coded for i in range(len(text) - length + 1))
    out = []
    for text in coded:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, mark in zip(text, gone) if not mark)
        out.append((len(text), kept, sum(a and not b for a, b in zip(gone, gone[1:]))))
    return out


@pytest.mark.parametrize("length, letters", [(20, "ab"), (33, "abcdefgh é"), (200, "abcdefghijk é")])
def test_against_a_count_of_all_strings(spark, length, letters):
    draw = random.Random(length)
    first = ["".join(draw.choices(letters, k=draw.randint(0, 700))) for _ in range(40)]
    texts = [*first, "", None, "a" * 500, "a" * (length - 1), "ab" * 150, first[3]]
    for _ in range(60):  # near copies: one place changed, the start cut off
        text, place = draw.choice(first), draw.randint(0, 700)
        texts.append((text[:place] + "".join(draw.choices(letters, k=2)) + text[place + 1 :])[draw.randint(0, 30) :])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", F.lit("x"))
    found = {row["doc_id"]: row for row in repeats.remove_repeats(rows.repartition(5), length).collect()}
    got = [(row["n_bytes"], bytes(row["kept"]), len(row["removed"])) for row in (found[i] for i in range(len(texts)))]
    assert got == plain_repeats(texts, length)


def test_passages_across_stretches_of_a_long_text(spark, monkeypatch):
    draw = random.Random(1)
    passage = "".join(draw.choices("abcdefgh", k=300))
    long = "".join(draw.choices("ijklmnop", k=3_000_000))
    edge = repeats.STRETCH - 100
    long = long[:edge] + passage + long[edge:]
    rows = spark.createDataFrame([(1, "short"), (2, long), (3, "x" + passage + "y")], "doc_id long, text string")
    found = {row["doc_id"]: row for row in repeats.remove_repeats(rows.coalesce(1)).collect()}
    assert [tuple(span) for span in found[2]["removed"]] == [(edge, edge + 300)]
    assert bytes(found[3]["kept"]) == b"xy" and found[1]["removed"] == []


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=250))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (1, "other")], "doc_id long, text string")
    found = repeats.remove_repeats(rows).collect()
    assert sorted((str(row["doc_id"]), row["n_bytes"], len(row["kept"])) for row in found) == [
        ("1", 5, 5), ("1", 250, 0), ("1", 250, 0), ("None", 0, 0), ("None", 250, 0)
    ]
    assert repeats.remove_repeats(rows.where("doc_id < 0")).count() == 0


def test_multikey_quicksort(monkeypatch):
    monkeypatch.setattr(repeats, "FEW", 8)
    tokens = np.random.default_rng(3).integers(-9, 9, (2, 3_000))
    order = repeats.multikey_quicksort(tokens)
    assert sorted(order) == list(range(3_000))
    assert tokens[:, order].T.tolist() == sorted(tokens.T.tolist())
