"""Whitening of vectors: their leading principal components, each scaled to a variance of 1.

Method: Jacobi-Davidson. The covariance matrix is never built. All the solver asks for is its product with a few vectors,
which one pass over the distributed, centred rows gives. Each round takes the best approximations within a small
subspace (Rayleigh-Ritz), locks those whose residual has reached double precision, and widens the subspace by one
correction for each of the others. The corrections solve equations projected off the approximation and the locked
components, by a few steps of MINRES; all equations take their steps together, so that a step is one pass.

What returns to the driver is a few vectors, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scratch import settle

#: Residual of a finished component, as a part of the largest eigenvalue.
PRECISION = 1e-13
INNER_STEPS = 8
#: Vectors in the subspace, for each component asked for, before it is narrowed to the best ones.
WIDEST, NARROWEST = 10, 3
#: Numbers that one task multiplies in a pass, at least: with fewer, starting the task takes longer than its work.
TASK_CELLS = 4_000_000

Product = Callable[[np.ndarray], np.ndarray]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def blocks_of(rows: DataFrame, width: int) -> RDD:
    """The rows' vectors as matrices of a few thousand rows, in the smallest integer type that holds them.

    The solver passes over them some hundred times, so they lie in as many partitions as their size asks for, however
    many small ones the rows come in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(0), width)
            kind = np.promote_types(np.min_scalar_type(values.min()), np.min_scalar_type(values.max()))
            yield pa.RecordBatch.from_pydict({"kind": [kind.str], "cells": [values.astype(kind).tobytes()]})

    tasks = 1 + rows.count() * width // TASK_CELLS
    packed = rows.coalesce(tasks).mapInArrow(run, "kind string, cells binary").rdd
    return packed.map(lambda row: np.frombuffer(row.cells, row.kind).reshape(-1, width))


def orthonormal(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the vectors add to the others, which are orthonormal themselves."""
    basis = np.concatenate([np.zeros((len(vectors), 0)), *others], axis=1)
    for vector in vectors.T:
        size = np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
        left = np.linalg.norm(vector)
        if left > 1e-12 * size:
            basis = np.concatenate([basis, vector[:, None] / left], axis=1)
            basis[:, -1] -= basis[:, :-1] @ (basis[:, :-1].T @ basis[:, -1])
            basis[:, -1] /= np.linalg.norm(basis[:, -1])
    return basis[:, sum(other.shape[1] for other in others) :]


def minres(rhs: np.ndarray, shift: float, fixed: np.ndarray) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Solves (A - shift) x = rhs for x orthogonal to ``fixed``, nearly. Yields vectors and is sent A times each of them."""

    def project(vector: np.ndarray) -> np.ndarray:
        return vector - fixed @ (fixed.T @ vector)

    rhs = project(rhs)
    size = np.linalg.norm(rhs)
    basis = rhs[:, None] / size
    small = np.zeros((INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        vector = basis[:, -1]
        vector = project((yield vector) - shift * vector)
        for _ in range(2):
            part = basis.T @ vector
            small[: step + 1, step] += part
            vector = vector - basis @ part
        small[step + 1, step] = left = np.linalg.norm(vector)
        if left <= 1e-14 * abs(small).max():
            break
        basis = np.concatenate([basis, vector[:, None] / left], axis=1)
    used = step + 1
    target = np.zeros(used + 1)
    target[0] = size
    return basis[:, :used] @ np.linalg.lstsq(small[: used + 1, :used], target, rcond=None)[0]


def together(solvers: list[Generator], product: Product) -> np.ndarray:
    """Runs the solvers side by side: one product serves a step of each."""
    asked, solved = {i: next(solver) for i, solver in enumerate(solvers)}, {}
    while asked:
        answers = product(np.stack(list(asked.values()), axis=1))
        for i, answer in zip(list(asked), answers.T):
            try:
                asked[i] = solvers[i].send(answer)
            except StopIteration as done:
                solved[i] = done.value
                del asked[i]
    return np.stack([solved[i] for i in sorted(solved)], axis=1)


def jacobi_davidson(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, falling, and their eigenvectors."""
    locked, values = np.zeros((width, 0)), []
    space = orthonormal(np.random.default_rng(0).standard_normal((width, min(width, NARROWEST * count))))
    images = product(space)
    while True:
        ritz, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        turn = turn[:, ::-1]
        space, images, ritz = space @ turn, images @ turn, ritz[::-1]
        rest = images - space * ritz
        rest -= locked @ (locked.T @ rest)
        largest = max([*values, ritz[0], 0.0])
        wanted = min(count - len(values), len(ritz))
        finished = np.linalg.norm(rest[:, :wanted], axis=0) <= PRECISION * largest
        done = wanted if finished.all() else int(np.argmin(finished))
        locked = np.concatenate([locked, space[:, :done]], axis=1)
        values += ritz[:done].tolist()
        if len(values) == count:
            return np.array(values), locked
        space, images, ritz, rest = space[:, done:], images[:, done:], ritz[done:], rest[:, done:]
        if space.shape[1] > WIDEST * count:
            space, images = space[:, : NARROWEST * count], images[:, : NARROWEST * count]
        open_pairs = [i for i in range(wanted - done) if not finished[done + i]]
        solvers = [minres(-rest[:, i], ritz[i], np.concatenate([locked, space[:, i : i + 1]], axis=1)) for i in open_pairs]
        added = orthonormal(together(solvers, product), locked, space)
        if not added.shape[1]:  # nothing is left to add: start from elsewhere
            added = orthonormal(np.random.default_rng(len(values)).standard_normal((width, count)), locked, space)
        if added.shape[1]:
            space = np.concatenate([space, added], axis=1)
            images = np.concatenate([images, product(added)], axis=1)


def whiten(vectors: DataFrame, count: int = 4, id_column: str = "id", vector_column: str = "vector") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every vector and each of ``count`` components.

    Vectors hold whole numbers (array<bigint>); null vectors and those holding nulls are left out, and shorter ones go on
    with zeros. Components are fitted to the distinct vectors: ``n`` is their number, ``deviation`` the sum over dimensions of
    (n * value - sum of all values)^2, null beyond 64 bits. ``whitened`` is the centred vector along the component over
    its standard deviation, ``explained`` the component's part of all variance, and ``identity_error`` the largest
    deviation of the whitened values' covariance from the identity. A component without variance has 0 in both and is no
    part of the error. There are never more components than dimensions. Columns other than the two are ignored. An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where("forall(vector, x -> x IS NOT NULL)")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    count = min(count, width)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", zeros))
    schema = T.StructType(
        [
            T.StructField(id_column, rows.schema["id"].dataType),
            *(T.StructField(name, T.LongType()) for name in ("component", "n", "deviation")),
            *(T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error")),
        ]
    )
    if not count:
        return rows.sparkSession.createDataFrame([], schema)
    distinct = settle(rows.select("vector").distinct(), "distinct-vectors")
    blocks = blocks_of(distinct, width).persist(StorageLevel.MEMORY_AND_DISK)

    def total(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return blocks.map(part).treeReduce(np.add)

    sums = total(lambda block: np.append(block.sum(axis=0, dtype=np.int64), len(block)))
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    product = lambda columns: total(lambda block: (block - mean).T @ ((block - mean) @ columns)) / n
    variance = float(total(lambda block: np.square(block - mean).sum())) / n
    values, components = jacobi_davidson(product, width, count) if variance else (np.zeros(count), np.eye(width)[:, :count])
    flat = values <= PRECISION * values[0]
    values = np.where(flat, 0.0, values)
    scaled = np.where(flat, 0.0, components / np.sqrt(np.where(flat, 1.0, values)))
    spread = total(lambda block: ((block - mean) @ scaled).T @ ((block - mean) @ scaled)) / n
    error = float(np.abs(spread - np.diag((~flat).astype(float))).max())
    blocks.unpersist()
    explained = values / variance if variance else values

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = matrix(batch.column("vector"), width)
            apart = np.square(n * block.astype(float) - sums).sum(axis=1)
            deviation = np.square(n * block - sums).sum(axis=1)  # exact while it stays below 2^63
            size = len(block)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(size), count))),
                    pa.array(np.tile(np.arange(1, count + 1), size)),
                    pa.array(np.full(size * count, n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(apart >= 2.0**63, count)),
                    pa.array(((block - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * count, error)),
                ],
                schema.names,
            )

    return rows.mapInArrow(run, schema)
