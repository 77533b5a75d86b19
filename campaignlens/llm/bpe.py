"""Byte-level BPE encoding and decoding of whole texts with a given rank file.

Method: corpus-level merge replay. The distinct pieces of a block of texts are laid out as one array of byte
tokens. An inverted index lists, for every merge, the positions where its pair stands. Merges are replayed in rank
order; each touches only its listed positions and the neighbours whose pairs changed. So a piece that occurs a
million times is merged once per block, and a merge costs what it changes, not what the corpus holds.

Token ids are packed as little-endian unsigned 32-bit integers, the form that training jobs map into memory.

A null or empty text has no tokens. Repeated rows are encoded alike; rows of an empty table stay none. Columns other
than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The pattern that splits a text into pieces for the public rank files; merges never cross a piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose distinct pieces are merged together; bounds a task's memory.
BLOCK_CHARS = 3_000_000
#: Rows whose texts or ids are taken out of an Arrow batch at a time.
ROWS_AT_ONCE = 500
#: Neighbours looked up at a time when a block is laid out.
PAIRS_AT_ONCE = 250_000
NO_PAIR = np.int32(2**31 - 1)


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """Content of a rank file (``base64(token) rank`` a line; about 1 MB), from this machine or any store Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class MergeTable:
    """Token bytes by id, and for every pair of tokens the id of their concatenation, if it is a token."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [
            (left * self.size + right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        keys, merged = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
        self.keys, self.merged = np.ascontiguousarray(keys), merged.astype(np.int32)
        # A merge that can make a pair of a lower rank than its own has to be applied once per piece at a time.
        parts = np.stack([self.keys // self.size, self.keys % self.size])
        self.careful = np.zeros(self.size, dtype=bool)
        for part in parts:
            self.careful[part[part > self.merged]] = True

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each concatenation, NO_PAIR where it is no token or a side is a border (negative)."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], NO_PAIR)


@functools.lru_cache(maxsize=2)
def merge_table(rank_file: bytes) -> MergeTable:
    return MergeTable(rank_file)


def _every_other(at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a run (``aaa``), keep the first, third, ... as merging from the left does."""
    touching = np.concatenate([[False], right[:-1] == at[1:]])
    if not touching.any():
        return at
    steps = np.arange(len(at))
    start = np.maximum.accumulate(np.where(touching, 0, steps))
    return at[(steps - start) % 2 == 0]


def _must_wait(at, rank, token, before, after, borders, table) -> np.ndarray:
    """Which positions of a merge have to wait for the piece's leftmost one: where it makes a pair of lower rank."""
    merged = np.full(len(at), rank, dtype=np.int32)
    made = np.minimum(
        table.pair_ranks(token[before[at]], merged), table.pair_ranks(merged, token[after[after[at]]])
    )
    lower = (made < rank) | (table.pair_ranks(merged[:1], merged[:1]) < rank)
    piece = np.searchsorted(borders, at)
    first = np.concatenate([[True], piece[1:] != piece[:-1]])
    return ~first & np.isin(piece, piece[lower])


def replay_merges(pieces: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all non-empty pieces in one array, and where each piece's tokens start (with the end)."""
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", dtype=np.uint8)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    borders = np.concatenate([[0], np.cumsum(lengths + 1)])
    token = table.of_byte[data]
    token[borders] = -1
    after = np.arange(1, len(data) + 1, dtype=np.int32)
    before = np.arange(-1, len(data) - 1, dtype=np.int32)
    pair = np.full(len(data), NO_PAIR, dtype=np.int32)
    for start in range(0, len(data) - 1, PAIRS_AT_ONCE):
        end = min(start + PAIRS_AT_ONCE, len(data) - 1)
        pair[start:end] = table.pair_ranks(token[start:end], token[start + 1 : end + 1])
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def list_positions(at: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()]
        for rank, lo, hi in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(at[lo:hi])

    if len(first := np.flatnonzero(pair != NO_PAIR).astype(np.int32)):
        list_positions(first, pair[first])
    while queue:
        rank = heapq.heappop(queue)
        listed = index.pop(rank)
        at = listed[0] if len(listed) == 1 else np.unique(np.concatenate(listed))
        at = at[pair[at] == rank]
        at = _every_other(at, after[at])
        if table.careful[rank] and len(at) > 1:
            later = _must_wait(at, rank, token, before, after, borders, table)
            if later.any():
                index[rank] = [at[later]]
                heapq.heappush(queue, rank)
                at = at[~later]
        if not len(at):
            continue
        gone = after[at]
        beyond = after[gone]
        token[at], token[gone], pair[gone] = rank, -2, NO_PAIR
        after[at], before[beyond] = beyond, at
        changed = np.concatenate([at, before[at]])
        ranks = table.pair_ranks(token[changed], token[after[changed]])
        pair[changed] = ranks
        if (found := ranks != NO_PAIR).any():
            list_positions(changed[found], ranks[found])
    kept = token >= 0
    starts = np.concatenate([[0], np.cumsum(kept)])[borders]
    return token[kept], starts


def _spread(first: np.ndarray, length: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Positions first, first + 1, ... of every number in ``row``, one after another."""
    sizes = length[row]
    ends = np.cumsum(sizes)
    return np.repeat(first[row] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _number_chunks(texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
    """Distinct chunks of the texts, and each text as chunk numbers.

    No piece holds a space after a character that is no white space, so texts are cut there and each distinct chunk is
    split into pieces once. A text with other white space before a space stays one chunk.
    """
    numbers: dict[str, int] = defaultdict(itertools.count().__next__)
    rows = []
    for text in texts:
        keys = text.split(" ")
        keys[0] += " "
        rows.append(np.fromiter(map(numbers.__getitem__, keys), np.int32, len(keys)))
    starts_text = np.fromiter((key[-1:] == " " for key in numbers), bool, len(numbers))
    open_end = np.fromiter((key == "" or key.removesuffix(" ")[-1:].isspace() for key in numbers), bool, len(numbers))
    chunks = [key[:-1] if starts else " " + key for key, starts in zip(numbers, starts_text)]
    for i, row in enumerate(rows):
        if open_end[row[:-1]].any():
            rows[i] = np.array([len(chunks)], dtype=np.int32)
            chunks.append(texts[i])
    return chunks, rows


def encode_block(texts: list[str], table: MergeTable) -> list[np.ndarray]:
    """Token ids of every text of a block."""
    chunks, rows = _number_chunks(texts)
    split = regex.compile(SPLIT_PATTERN).findall
    numbers: dict[str, int] = defaultdict(itertools.count().__next__)
    found: list[int] = []
    chunk_first = np.zeros(len(chunks) + 1, np.int64)
    for i, chunk in enumerate(chunks):
        found += map(numbers.__getitem__, split(chunk))
        chunk_first[i + 1] = len(found)
    pieces = [piece.encode() for piece in numbers]
    whole = np.array([table.ranks.get(piece, -1) for piece in pieces], dtype=np.int32)
    is_whole = whole >= 0
    merged, starts = replay_merges([p for p, known in zip(pieces, is_whole) if not known], table)
    # Tokens of the merged pieces, then one for each piece that is a token itself; then in the order of the chunks.
    tokens = np.concatenate([merged, whole[is_whole]])
    first, length = np.empty(len(pieces), np.int64), np.ones(len(pieces), np.int64)
    first[is_whole] = len(merged) + np.arange(is_whole.sum())
    first[~is_whole], length[~is_whole] = starts[:-1], np.diff(starts)
    of_chunks = np.array(found, dtype=np.int32)
    tokens = tokens[_spread(first, length, of_chunks)].astype("<u4")
    token_ends = np.concatenate([[0], np.cumsum(length[of_chunks])])[chunk_first]
    chunk_length = np.diff(token_ends)
    return [tokens[_spread(token_ends, chunk_length, row)] for row in rows]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, held = [], 0
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for text in texts.slice(start, ROWS_AT_ONCE).to_pylist():
            block.append(text or "")
            held += len(text or "")
            if held >= BLOCK_CHARS:
                yield block
                block, held = [], 0
    if block:
        yield block


def _give_back() -> None:
    """Spark keeps idle Python workers for a while; they need not hold the memory of their last batches."""
    pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids): each row's text as packed token ids, special tokens read as ordinary text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(rank_file)
        for batch in batches:
            done = 0
            for block in _blocks(batch.column(1)):
                packed = pa.array([ids.tobytes() for ids in encode_block(block, table)], type=pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(block)), packed], [id_column, "ids"])
                done += len(block)
            _give_back()

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids binary")


def decode(tokens: DataFrame, rank_file: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, ids, decoded): the bytes that packed token ids stand for. Null ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = merge_table(rank_file).tokens.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                packed = (np.frombuffer(ids or b"", dtype="<u4").tolist() for ids in part.column(1).to_pylist())
                texts = pa.array([b"".join(map(token, ids)) for ids in packed], type=pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], [id_column, "ids", "decoded"])
            _give_back()

    rows = tokens.select(F.col(id_column), F.col(ids_column).alias("ids"))
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, ids binary, decoded binary")
