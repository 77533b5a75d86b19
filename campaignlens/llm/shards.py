"""Even shards of a corpus in which equal texts stay together.

Method: minimax contiguous partition. Texts are ordered by their hash and laid into atomic groups, each a range of that
order, so equal texts always share a group. The smallest shard capacity that a greedy fill of the ordered groups can meet
is found by binary search, and the order is cut within that capacity: each cut lies as near as it can to an even part of
what is left, so the slack doesn't gather in the last shards. A group above an even part, swollen by copies of one text,
gets a shard of its own first.

The driver sees one size and count per group, ``GROUPS_PER_SHARD`` for every shard at any corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import settle

GROUPS_PER_SHARD = 400


def fill(sizes: np.ndarray, capacity: int) -> list[int]:
    """Where a greedy fill of shards of ``capacity`` cuts the ordered sizes: the end of each shard."""
    total, ends, at = np.concatenate([[0], np.cumsum(sizes)]), [], 0
    while at < len(sizes):
        at = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
        ends.append(at)
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> tuple[int, list[int]]:
    """The smallest capacity at which ``shards`` contiguous shards hold all sizes, and the end of each shard."""
    low, high = int(max(sizes.max(), -(-sizes.sum() // shards))), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(fill(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low, even_cuts(sizes, shards, low)


def even_cuts(sizes: np.ndarray, shards: int, capacity: int) -> list[int]:
    """The ends of near equal shards within ``capacity``, none of them empty if there are enough sizes."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    # Filled from the back, the last 1, 2, ... shards reach down to these places: the cut before them can't lie lower.
    reach = [len(sizes) - end for end in fill(sizes[::-1], capacity)]
    at, ends = 0, []
    for left in range(shards - 1, -1, -1):
        even = (total[-1] - total[at]) / (left + 1) + total[at]
        end = int(np.searchsorted(total, even))
        end -= end > at + 1 and even - total[end - 1] < total[end] - even
        most = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
        least = reach[left - 1] if 0 < left <= len(reach) else 0 if left else len(sizes)
        end = max(min(end, most, max(len(sizes) - left, at + 1)), least, min(at + 1, len(sizes)))
        ends.append(end)
        at = end
    return ends


def shard_of_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every group. Groups above an even part of what is left stand alone."""
    shard, rest = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    left = shards
    while left > 1 and len(rest) > 1 and sizes[largest := rest[np.argmax(sizes[rest])]] * left > sizes[rest].sum():
        left -= 1
        shard[largest] = left
        rest = rest[rest != largest]
    _, ends = minimax_cuts(sizes[rest], left)
    shard[rest] = np.searchsorted(ends, np.arange(len(rest)), side="right")
    return shard


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 plus 16 for its record."""
    return F.octet_length(text).cast("long") + 16


def assign_shards(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row: shards of near equal bytes, slots gapless from 0.

    A null text counts as an empty one, of size 16. Repeated rows each get a slot of their own in one shard. With few
    distinct texts some shards stay empty. Other columns are ignored. An empty table gives an empty result.
    """
    text, groups = F.coalesce(F.col(text_column).cast("string"), F.lit("")), GROUPS_PER_SHARD * shards
    rows = settle(
        docs.select(
            F.col(id_column).alias("id"),
            text_size(text).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("unit"),
        ),
        "sizes",
    )
    units = rows.groupBy("unit").agg(F.sum("size"), F.count(F.lit(1))).orderBy("unit").collect()
    if not units:
        return _result(rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}), id_column)
    number, size, count = np.array([tuple(unit) for unit in units], dtype=np.int64).T
    shard = shard_of_groups(size, shards)
    # Rows are numbered in parts of bounded size; a group swollen by copies is numbered in several parts.
    parts = np.maximum(1, -(-count // max(1, int(count.sum()) // groups)))
    plan = docs.sparkSession.createDataFrame(
        list(zip(number.tolist(), shard.tolist(), parts.tolist())), "unit int, shard int, parts long"
    )
    placed = rows.join(F.broadcast(plan), "unit").withColumn("part", F.pmod(F.xxhash64("id", "unit"), F.col("parts")))
    # At most two parts for each group, whatever the number of rows.
    counts = placed.groupBy("shard", "unit", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.selectExpr(
        "unit", "part", "sum(n) OVER (PARTITION BY shard ORDER BY unit, part ROWS UNBOUNDED PRECEDING) - n AS offset"
    )
    numbered = placed.withColumn("place", F.expr("row_number() OVER (PARTITION BY unit, part ORDER BY id)"))
    slots = numbered.join(F.broadcast(offsets), ["unit", "part"]).withColumn("slot", F.col("offset") + F.col("place") - 1)
    return _result(slots, id_column)


def _result(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as one Parquet folder per shard, each file in slot order. Ids must be unique."""
    places = assigned.select(id_column, "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, id_column)
    rows.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
