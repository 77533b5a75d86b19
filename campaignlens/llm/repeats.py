"""Passages that documents share, found by sorting suffixes.

A byte is removed if a string of ``length`` bytes that covers it starts anywhere else too. Suffixes are compared by their
leading tokens: splitters sampled from them deal them out in ranges, every bucket sorts its own by multikey quicksort and
compares neighbours, and the ends of adjoining buckets are compared last. Suffixes that are equal in all tokens may lie in
several buckets, so a passage that every document holds fills no single task.

Sorting the suffix of every byte would move each text many times over, so it is done twice, coarse and fine:

* Every string of ``length`` bytes names a marker, the leftmost of its half-length strings with the lowest hash. Equal
  strings name equal markers. A suffix per marker is sorted by two tokens: the marker, and all text of the strings that
  name it. Where both repeat, all those strings repeat; where not even the marker does, none can.
* Only strings whose marker repeats beside other text are sorted one by one, by their first eight bytes and a digest of
  the whole string.

Digests have 64 bits and count only between suffixes whose other token is equal too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scratch import settle

#: Text looked at in one go; longer documents are read in stretches.
STRETCH = 1 << 20
#: Ties of fewer suffixes are sorted directly.
FEW = 4096
#: A place in a document: 23 bits of its text's hash, 32 of the first string's start, 8 of the strings that follow it.
START_BITS, MORE_BITS = 32, 8

BYTE_VALUES = np.random.default_rng(200).integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15

PLACE = "id {id}, at long"
SORTED = PLACE + ", before int, after int, bucket int, last boolean, t0 long, t1 long"


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Markers:
    """Finds the markers of all strings of ``length`` bytes in a stretch of text."""

    def __init__(self, length: int):
        self.length, self.marker = length, (length + 1) // 2
        most = STRETCH + length
        self.up, self.down = powers(BASE, most), powers(pow(BASE, -1, 2**64), most)
        self.place_bits = np.uint64(most.bit_length())

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(marker's hash, first string, last string) of each run of strings with one marker; no run crosses an end."""
        strings, width = len(data) - self.length + 1, self.length - self.marker + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=sums[1:])
        hashes = (sums[self.marker :] - sums[: -self.marker]) * self.down[: len(data) - self.marker + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        # The lowest hash in each window of ``width`` places, with the place in its low bits: the lowest from the
        # window's start to the end of a block, and from the next block's start to the window's end.
        ranked = hashes >> self.place_bits << self.place_bits | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.concatenate([ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
        onward = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(back[:strings], onward[width - 1 : width - 1 + strings])
        marker = (lowest & ((np.uint64(1) << self.place_bits) - np.uint64(1))).astype(np.int64)
        start = np.arange(strings)
        document = np.searchsorted(ends, start, side="right")
        whole = start + self.length <= ends[document]
        start, marker, document = start[whole], marker[whole], document[whole]
        if not len(start):
            return hashes[:0], start, start
        cuts = np.flatnonzero((np.diff(marker) != 0) | (np.diff(document) != 0)) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(start)]]) - 1
        return hashes[marker[first]], start[first], start[last]


def stretches(ends: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the pieces to read: documents together up to ``STRETCH`` bytes, longer ones by overlapping parts."""
    start = before = 0
    for end in ends.tolist():
        if end - start > STRETCH:
            if before > start:
                yield start, before
            start = before
            while end - start > STRETCH + length:
                yield start, start + STRETCH + length - 1
                start += STRETCH
        before = end
    yield start, before


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column behind each other, and where each ends."""
    values = pa.compute.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    found = (digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(found, np.uint64, len(starts)).view(np.int64)


def marker_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(t0, t1, id, at) of every run of strings that name one marker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        markers = Markers(length)
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            begins = np.concatenate([[0], ends[:-1]])
            version = batch.column("version").to_numpy() << (START_BITS + MORE_BITS)
            for a, b in stretches(ends, length):
                if b - a < length:
                    continue
                part = data[a:b]
                inside = ends[np.searchsorted(ends, a, side="right") :]
                inside = np.minimum(inside[: np.searchsorted(inside, b) + 1], b) - a
                marker, first, last = markers(part, inside)
                row = np.searchsorted(ends, first + a, side="right")
                at = version[row] | (first + a - begins[row]) << MORE_BITS | (last - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(marker.view(np.int64)),
                        pa.array(digests(part, first, last + length)),
                        batch.column("id").take(pa.array(row)),
                        pa.array(at),
                    ],
                    ["t0", "t1", "id", "at"],
                )

    return docs.select("id", "version", "text").mapInArrow(run, f"t0 long, t1 long, {place_type(docs)}")


def place_type(docs: DataFrame) -> str:
    return PLACE.format(id=docs.schema["id"].dataType.simpleString())


def string_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(t0, t1, id, at) of every string of the runs in column ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed in enumerate(batch.column("packed")):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                runs = batch.column("runs")[row].values.to_numpy()
                first, count = starts_of(runs), (runs & ((1 << MORE_BITS) - 1)) + 1
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(first, count) + step
                lead = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)[start]
                lead = np.ascontiguousarray(lead).view(">u8").ravel().astype(np.uint64) ^ np.uint64(1 << 63)
                version = runs[0] >> (START_BITS + MORE_BITS) << (START_BITS + MORE_BITS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lead.view(np.int64)),  # ordered as the bytes are
                        pa.array(digests(data, start, start + length)),
                        batch.column("id").take(pa.array(np.full(len(start), row))),
                        pa.array(version | start << MORE_BITS),
                    ],
                    ["t0", "t1", "id", "at"],
                )

    return docs.select("id", "packed", "runs").mapInArrow(run, f"t0 long, t1 long, {place_type(docs)}")


def starts_of(places: np.ndarray) -> np.ndarray:
    return places >> MORE_BITS & ((1 << START_BITS) - 1)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """The order of suffixes by their tokens, one row of ``tokens`` for each depth."""
    order = np.arange(tokens.shape[1])
    todo = [(0, len(order), 0)]
    while todo:
        start, end, depth = todo.pop()
        rows = order[start:end]
        if depth == len(tokens) or end - start < 2:
            continue
        if end - start <= FEW:
            order[start:end] = rows[np.lexsort(tokens[depth:, rows][::-1])]
            continue
        token = tokens[depth, rows]
        pivot = np.partition(token, len(token) // 2)[len(token) // 2]
        less, same, more = rows[token < pivot], rows[token == pivot], rows[token > pivot]
        order[start:end] = np.concatenate([less, same, more])
        todo.append((start, start + len(less), depth))
        todo.append((start + len(less), end - len(more), depth + 1))
        todo.append((end - len(more), end, depth))
    return order


def shared_tokens(suffixes: DataFrame, name: str) -> DataFrame:
    """(id, at, before, after): how many leading tokens a suffix shares with its neighbours in the order of all suffixes.

    Suffixes that share none are left out.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        tokens = np.stack([rows.column("t0").to_numpy(), rows.column("t1").to_numpy()])
        order = multikey_quicksort(tokens)
        tokens = tokens[:, order]
        same = tokens[:, 1:] == tokens[:, :-1]
        shared = np.concatenate([[0], same[0].astype(np.int32) + (same[0] & same[1]), [0]]).astype(np.int32)
        before, after = shared[:-1], shared[1:]
        keep = (before > 0) | (after > 0)
        keep[[0, -1]] = True
        keep = np.flatnonzero(keep)
        outer = (keep == 0) | (keep == len(order) - 1)
        places = rows.select(["id", "at"]).take(pa.array(order[keep]))
        added = {
            "before": pa.array(before[keep]),
            "after": pa.array(after[keep]),
            "bucket": pa.array(np.full(len(keep), TaskContext.get().partitionId(), np.int32), mask=~outer),
            "last": pa.array(keep == len(order) - 1, mask=~outer),
            "t0": pa.array(tokens[0, keep], mask=~outer),
            "t1": pa.array(tokens[1, keep], mask=~outer),
        }
        for column, values in added.items():
            places = places.append_column(column, values)
        yield from places.combine_chunks().to_batches(max_chunksize=100_000)

    dealt = suffixes.repartitionByRange("t0", "t1", "id", "at")
    schema = SORTED.format(id=suffixes.schema["id"].dataType.simpleString())
    found = settle(dealt.mapInArrow(sort, schema), name)
    return found.where("bucket IS NULL").unionByName(across_buckets(found)).select("id", "at", "before", "after")


def across_buckets(found: DataFrame) -> DataFrame:
    """The first and last suffix of every bucket, compared with those of the buckets beside it: two rows a bucket at most."""
    outer = [row.asDict() for row in found.where("bucket IS NOT NULL").orderBy("bucket", "last").collect()]
    for low, high in zip(outer, outer[1:]):
        if low["bucket"] != high["bucket"]:
            low["after"] = high["before"] = (low["t0"] == high["t0"]) * (1 + (low["t1"] == high["t1"]))
    outer = [row for row in outer if row["before"] or row["after"]]
    return found.sparkSession.createDataFrame(outer, found.schema)


def pack(text: Column) -> Column:
    """UTF-8 bytes of a text, compressed for the way to another task."""

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor().compress
        return pd.Series([compress((text or "").encode()) for text in texts], dtype=object)

    return run(text)


def unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def version_of(place: Column) -> Column:
    return F.shiftrightunsigned(place, START_BITS + MORE_BITS)


def by_document(places: DataFrame, name: str) -> DataFrame:
    """The places of each document in a list."""
    document = F.col("id").alias("of"), version_of(F.col("at")).alias("v")
    return places.groupBy(*document).agg(F.collect_list("at").alias(name))


def cut(docs: DataFrame, length: int) -> DataFrame:
    """Every document without its strings in ``runs``."""
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType(
        [
            docs.schema["id"],
            T.StructField("n_bytes", T.LongType()),
            T.StructField("removed", T.ArrayType(span)),
            T.StructField("kept", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for packed, runs in zip(batch.column("packed"), batch.column("runs")):
                data = unpack(packed.as_py())
                spans = merged(runs.values.to_numpy(), length) if runs.is_valid else []
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
            columns = [pa.array(values, type_) for values, type_ in zip((sizes, removed, kept), types)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], schema.names)

    return docs.select("id", "packed", "runs").mapInArrow(run, schema)


def merged(runs: np.ndarray, length: int) -> list[list[int]]:
    """The bytes that runs of strings cover, as [start, end) spans that don't touch."""
    starts = starts_of(runs)
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + (runs & ((1 << MORE_BITS) - 1)) + length)[order]
    reach = np.maximum.accumulate(ends)
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return np.stack([starts[first], reach[np.concatenate([first[1:], [True]])]], axis=1).tolist()


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) for every row: its text's UTF-8 bytes without those that repeat.

    ``length`` is from 2 to 500. ``removed`` lists the spans taken out, as [start, end); spans never touch. ``kept`` holds
    the other bytes, which may begin or end within a character. Strings are judged on the texts as given, within one text
    too, and never reach from one text into another. A null text counts as empty. Repeated rows are copies like any other
    and lose all bytes from ``length`` on. Null ids and columns other than the two are allowed. An empty table gives an
    empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    docs = docs.withColumn("version", F.shiftrightunsigned(F.xxhash64("text"), START_BITS + MORE_BITS + 1))
    packed = docs.select("id", "version", pack(F.col("text")).alias("packed"))

    def with_runs(places: DataFrame, how: str) -> DataFrame:
        lists = by_document(places, "runs")
        return packed.join(lists, packed["id"].eqNullSafe(lists["of"]) & (packed["version"] == lists["v"]), how)

    markers = shared_tokens(marker_suffixes(docs, length), "markers")
    open_runs = markers.where("before = 1 OR after = 1").select("id", "at")
    strings = shared_tokens(string_suffixes(with_runs(open_runs, "inner"), length), "strings")
    repeated = markers.unionByName(strings).where("before = 2 OR after = 2").select("id", "at")
    return cut(with_runs(repeated, "left"), length).withColumnRenamed("id", id_column)
