"""The trie of conversation beginnings: which first turns conversations share, and what sharing them would save.

A node is a distinct sequence of first turns. It is named by a digest that grows turn by turn, so texts are read once and
never compared or moved.

Totals over subtrees come from time-forward processing. Nodes are sorted by level, the deepest first, and every node passes
its totals to its parent through a priority queue that holds them until the parent's turn comes, on disk if they are many.
That is done in every shard of the trie at once, then for the nodes above the shards, which take in the totals of the
shards' roots. A shard is a subtree with few enough conversations; whatever many conversations begin with lies above. So a
greeting that a third of all conversations share burdens no shard.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .scratch import settle

WORD = r"[^\x20\x09-\x0D]+"
#: A subtree with more than this part of all conversations is cut into several shards.
LARGEST_SHARD = 1 / 500
#: Totals that a queue keeps in memory.
QUEUE_ROWS = 500_000
#: What a node passes on: how many children it stands for (itself), its leaves and its saved tokens.
PASSED = ("n_children", "n_leaves", "saved_tokens")
ROOT = bytes(16)


class SpillingQueue:
    """Totals waiting for the nodes they are meant for, the next one first. Beyond ``room`` they wait in sorted files."""

    def __init__(self, room: int = QUEUE_ROWS):
        self.room, self.fresh = room, 0
        self.heap: list[tuple] = []  # (key, number of the file or -1, totals)
        self.files: list[Iterator[tuple]] = []

    def push(self, key: tuple, totals: tuple) -> None:
        if self.fresh >= self.room:
            self._spill()
        heapq.heappush(self.heap, (key, -1, totals))
        self.fresh += 1

    def take(self, key: tuple) -> tuple[int, ...]:
        """The sum of all totals for ``key``, which no longer wait."""
        total = (0,) * len(PASSED)
        while self.heap and self.heap[0][0] == key:
            _, file, totals = heapq.heappop(self.heap)
            total = tuple(map(sum, zip(total, totals)))
            if file < 0:
                self.fresh -= 1
            else:
                self._read_on(file)
        return total

    def _spill(self) -> None:
        fresh = sorted(item for item in self.heap if item[1] < 0)
        self.heap = [item for item in self.heap if item[1] >= 0]
        heapq.heapify(self.heap)
        self.fresh = 0
        self.files.append(self._stored(fresh))
        self._read_on(len(self.files) - 1)

    @staticmethod
    def _stored(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()  # scratch of this task alone, gone with it
        for start in range(0, len(items), 1000):
            pickle.dump([(key, totals) for key, _, totals in items[start : start + 1000]], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(0, len(items), 1000):
                    yield from pickle.load(file)

        return read()

    def _read_on(self, file: int) -> None:
        for key, totals in self.files[file]:
            heapq.heappush(self.heap, (key, file, totals))
            return


def pass_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up every node's totals. Nodes come deepest first, those of a level by name; a parent may lie elsewhere."""
    queue = SpillingQueue()
    for batch in batches:
        given = [batch.column(name).to_pylist() for name in ("depth", "node", "parent", "is_top", *PASSED)]
        found = []
        for depth, node, parent, is_top, *totals in zip(*given):
            children, leaves, saved = map(sum, zip(totals, queue.take((-depth, node))))
            found.append((children, leaves or 1, saved))
            if not is_top:
                queue.push((1 - depth, parent), (1, leaves or 1, saved))
        columns = dict(zip(batch.schema.names, batch.columns))
        columns |= {name: pa.array(values, pa.int64()) for name, values in zip(PASSED, zip(*found))}
        yield pa.RecordBatch.from_pydict(columns)


def turn_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words, is_end): each conversation's path from the root, the root included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    numbered = said.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("depth")

    def name(*halves: Column) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    sums = [F.bit_xor(F.xxhash64("depth", half)).over(so_far) for half in ("a", "b")]
    paths = numbered.withColumn("node", name(*sums))
    parent = F.coalesce(F.lag("node").over(so_far), F.lit(ROOT))
    is_end = F.lead("node").over(so_far).isNull()
    paths = paths.select("conv_id", "depth", "node", parent.alias("parent"), "words", is_end.alias("is_end"))
    spoken = turns.select("conv_id", F.lit(True).alias("spoken")).distinct()
    roots = conversations.join(spoken, "conv_id", "left").select(
        "conv_id", F.lit(0).alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("words"), F.col("spoken").isNull().alias("is_end"),
    )
    return paths.unionByName(roots)


def end_digests(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of the conversations that end there, rising and separated by commas.

    Ids are put together in sorted stretches first, so that a node where very many end is a few long rows and no list.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [0, *(i for i in range(1, len(nodes)) if nodes[i] != nodes[i - 1]), len(nodes)]
            parts = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type_) for column, type_ in zip(zip(*parts), (pa.binary(), ids_type, pa.string()))],
                ["node", "low", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((last, sha.hexdigest()))
                last, sha = node, hashlib.sha256(ids.encode())
            yield row_batch(done)
        if sha:
            yield row_batch([(last, sha.hexdigest())])

    def row_batch(rows: list[tuple]) -> pa.RecordBatch:
        nodes, hashes = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])

    kind = paths.schema["conv_id"].dataType.simpleString()
    ids_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    ends = paths.where("is_end").select("node", "conv_id").repartitionByRange("node", "conv_id")
    parts = ends.sortWithinPartitions("node", "conv_id").mapInArrow(join, f"node binary, low {kind}, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "low").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` names further conversations, which have no turns.
    Turns are ordered by ``turn``, null first; of several with one number the order is fixed but free. A null role or text
    counts as empty, and turns without a conv_id are left out. Other columns are ignored. Without any conversation the
    result is empty.

    A node is known by ``conv_id``, its smallest member, and ``depth``. ``n_convs`` conversations begin with it,
    ``n_children`` nodes follow it, and its subtree, itself included, has ``n_leaves`` nodes without children.
    ``saved_tokens`` is the number of words that the subtree's conversations repeat of each other, and ``ends_sha256``
    tells which conversations have no further turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id IS NOT NULL")
    named = turns.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    paths = settle(turn_digests(turns, named.distinct()), "conversation-paths")
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")
    )
    nodes = settle(nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).drop("words"), "nodes")
    all_convs = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    is_upper = F.col("n_convs") > max(1.0, all_convs * LARGEST_SHARD)

    upper = nodes.where(is_upper).select("node", F.lit(True).alias("is_upper"))
    inside = paths.join(upper, "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    none = {name: F.lit(0).cast("long") for name in ("n_children", "n_leaves")}
    shards = nodes.where(~is_upper).join(inside, "conv_id").withColumns(none | {"is_top": F.col("node") == F.col("shard")})
    order = [F.col("depth").desc(), F.col("node")]
    lower = shards.repartition("shard").sortWithinPartitions(*order).mapInArrow(pass_forward, shards.schema)
    lower = settle(lower.drop("shard"), "shards")

    from_below = lower.where("is_top").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")
    )
    above = nodes.where(is_upper).join(from_below, "node", "left").withColumns(
        {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("n_children", "n_leaves")}
        | {"saved_tokens": F.col("saved_tokens") + F.coalesce("below", F.lit(0)), "is_top": F.col("depth") == 0}
    ).select(lower.columns)
    above = above.repartition(1).sortWithinPartitions(*order).mapInArrow(pass_forward, above.schema)

    summed = settle(lower.unionByName(above), "summed")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    no_ends = F.lit(hashlib.sha256().hexdigest())
    return summed.join(parents, "parent", "left").join(end_digests(paths), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
    )
