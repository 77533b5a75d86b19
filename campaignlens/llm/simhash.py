"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Method: anchor-point covering. The anchors are the words of the perfect Hamming code over the fingerprint's first 63
bits: every 63-bit value lies within 1 bit (the covering radius) of exactly one anchor. Two fingerprints within 2 bits
have a point midway, within 1 bit of both, and so meet at the anchor of that point, at most 2 bits away from each.
Every distinct fingerprint is therefore copied to the at most 32 anchors within 2 bits and compared there. In general
the copies go to all anchors within the covering radius plus half the threshold.

At most 4,034 distinct fingerprints can lie that near to an anchor, so no group grows with the corpus, however many
copies or near copies a document has. Each group passes on a spanning forest of its links, not all pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import component_roots
from .scratch import settle

HASH_SEED = 42
CODE_BITS = 63
#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 50_000


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is 1 if it is set in over half the hashes of its word shingles."""
    words = (text or "").encode().lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest, counts, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 0
    shingles = iter(shingles)
    while part := [digest(s, HASH_SEED) for s in itertools.islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
        total += len(part)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long. A null text and one without words have fingerprint 0."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, shingle_words) for text in texts], dtype="int64")

    return run(text.cast("string"))


@functools.lru_cache(maxsize=4)
def anchor_offsets(radius: int) -> list[np.ndarray]:
    """For each syndrome of a 63-bit value, the bits to flip to reach every anchor within ``radius``."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for size in range(radius + 1):
        for places in itertools.combinations(range(1, CODE_BITS + 1), size):
            syndrome = functools.reduce(int.__xor__, places, 0)
            flips[syndrome].append(sum(1 << (place - 1) for place in places))
    return [np.array(f, dtype=np.uint64) for f in flips]


def anchors_of(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within ``radius`` of each fingerprint's first 63 bits."""
    offsets = anchor_offsets(radius)
    syndrome = np.zeros(len(prints), dtype=np.int64)
    for bit in range(6):
        mask = sum(1 << (place - 1) for place in range(1, CODE_BITS + 1) if place >> bit & 1)
        syndrome |= (np.bitwise_count(prints & np.uint64(mask)) & 1).astype(np.int64) << bit
    low = prints & np.uint64((1 << CODE_BITS) - 1)
    sizes = np.array([len(f) for f in offsets])[syndrome]
    starts = np.concatenate([[0], np.cumsum([len(f) for f in offsets])])[syndrome]
    ends = np.cumsum(sizes)
    rows = np.repeat(np.arange(len(prints)), sizes)
    take = np.repeat(starts - ends + sizes, sizes) + np.arange(len(rows))
    return rows, low[rows] ^ np.concatenate(offsets)[take]


def forest(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one anchor within ``max_bits`` of each other, directly or by steps.

    Rows of one anchor stand together. All pairs of a group are compared, but each fingerprint gets one link at most.
    """
    firsts, seconds = [], []
    rows = np.arange(len(prints))
    for apart in range(1, len(prints)):
        rows = rows[rows < len(prints) - apart]
        rows = rows[anchors[rows] == anchors[rows + apart]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + apart]) <= max_bits]
        firsts.append(near)
        seconds.append(near + apart)
    if not firsts or not len(first := np.concatenate(firsts)):
        return prints[:0], prints[:0]
    second = np.concatenate(seconds)
    root = np.arange(len(prints))
    while True:
        low = np.minimum(root[first], root[second])
        grown = root.copy()
        np.minimum.at(grown, first, low)
        np.minimum.at(grown, second, low)
        grown = grown[grown]
        if (grown == root).all():
            break
        root = grown
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``print``) that join all within ``max_bits``."""
    radius = 1 + (max_bits + 1) // 2

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, anchors = anchors_of(values.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(values[rows])], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = prints = np.zeros(0, np.int64)

        def linked(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            a, b = forest(anchors, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:  # sorted by anchor; the last group may go on in the next batch
            anchors = np.concatenate([anchors, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(anchors):
                whole = int(np.searchsorted(anchors, anchors[-1]))
                yield linked(anchors[:whole], prints[:whole])
                anchors, prints = anchors[whole:], prints[whole:]
        yield linked(anchors, prints)

    return (
        prints.select("print")
        .mapInArrow(to_anchors, "anchor long, print long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row: the smallest id reachable over links of at most ``max_bits``.

    A null text and one without words have fingerprint 0, which links like any other. Repeated rows share a component.
    A row with a null id belongs to a component but never names it, unless all its ids are null. Columns other than the
    id and the text are ignored. An empty table gives an empty result.
    """
    prints = docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("print"))
    prints = settle(prints, "fingerprints")
    known = prints.groupBy("print").agg(F.min("id").alias("low"))
    roots = component_roots(near_links(known, max_bits))
    rooted = known.join(roots, known["print"] == roots["node"], "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")
    )
    lows = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = settle(rooted.join(lows, "root").select("print", "component_id"), "components")
    return prints.join(named, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
