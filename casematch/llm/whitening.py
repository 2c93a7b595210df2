"""Embedding whitening from exact integer statistics.

Entries are scaled to integers. Each task shifts a block of vectors by the
block's smallest entry per dimension and packs every bit of the shifted
integers, across rows, into 64-bit words: one bit plane per dimension and bit.
The product sum of two dimensions is then the sum over their planes of
2**(a + b) times the number of rows that have both bits set. Blocks are shifted
back and added as decimals in Spark, so sums and covariances are exact however
the rows are dealt. What reaches the Spark driver is one number per pair of
dimensions, never vectors; eigenvectors are found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casematch.session import ship_package


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: integer sums of ``n`` vectors, and the components as columns."""
    n: int
    scale: int
    offset: int
    sums: list[int]
    vectors: np.ndarray     # unit eigenvectors, by falling eigenvalue
    values: np.ndarray      # their eigenvalues
    explained: np.ndarray   # their shares of the total variance

    @property
    def dims(self) -> int:
        return len(self.sums)


def usable(vector: Column) -> Column:
    """True for a vector that is not null and holds neither nulls nor non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def integers(column: pa.ListArray, dims: int, scale: int, offset: int) -> np.ndarray:
    """floor(scale * entry) + offset of vectors of equal length, one row each."""
    entries = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(entries) and np.abs(entries).max() >= 2.0 ** 52:
        raise ValueError("a vector has an entry too large to be counted exactly")
    return entries.astype(np.int64).reshape(-1, dims) + offset


def product_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of non-negative integers, as Python integers."""
    widths = [max(1, int(top).bit_length()) for top in x.max(axis=0)]
    first = np.concatenate([[0], np.cumsum(widths)])
    planes = np.zeros((first[-1], -(-len(x) // 64) * 8), np.uint8)
    for d, width in enumerate(widths):
        bits = (x[:, d] >> np.arange(width)[:, None]) & 1
        planes[first[d]:first[d + 1], :-(-len(x) // 8)] = np.packbits(bits.astype(np.uint8), axis=1)
    words = planes.view(np.uint64)
    both = np.zeros((len(words), len(words)), np.int64)
    for p, plane in enumerate(words):
        both[p, p:] = both[p:, p] = np.bitwise_count(words[p:] & plane).sum(axis=1, dtype=np.int64)
    power = np.array([1 << a for width in widths for a in range(width)], object if max(widths) > 22 else np.int64)
    weighted = both * power[:, None] * power
    return np.add.reduceat(np.add.reduceat(weighted, first[:-1], axis=0), first[:-1], axis=1).astype(object)


def _scatter(scale: int, offset: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}

        def add(column: pa.ListArray, dims: int) -> None:
            x = integers(column, dims, scale, offset)
            low = x.min(axis=0)
            # A column of ones makes sums and the number of rows products like all others.
            found = product_sums(np.column_stack([x - low, np.ones(len(x), np.int64)]))
            low = np.append(low, 0).astype(object)
            moved = np.outer(low, found[-1])
            held[dims] = held.get(dims, 0) + found + moved + moved.T + len(x) * np.outer(low, low)

        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            for dims in np.unique(sizes[sizes > 0]):
                add(column.filter(pa.array(sizes == dims)), int(dims))
        for dims, total in held.items():
            i, j = np.triu_indices(dims + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), dims)), pa.array(i), pa.array(j),
                 pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["dims", "i", "j", "total"])
    return run


def fit(vectors: DataFrame, vector_col: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> Whitening | None:
    """Whitening of all usable vectors; None when there are none.

    The table's dimension is that of its longest vector; shorter ones lack
    entries and count as vectors with nulls. Directions without variance
    (all of them for a single row) have no component.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    found = (rows.mapInArrow(_scatter(scale, offset), "dims long, i long, j long, total decimal(38,0)")
             .groupBy("dims", "i", "j").agg(F.sum("total").alias("total")).toArrow())
    if not found.num_rows:
        return None
    dims = max(found.column("dims").to_pylist())
    total = np.zeros((dims + 1, dims + 1), object)
    for d, i, j, v in zip(*(found.column(c).to_pylist() for c in ("dims", "i", "j", "total"))):
        if d == dims:
            total[i, j] = total[j, i] = int(v)
    n, sums = total[-1, -1], total[:-1, -1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1], components[:, ::-1]
    real = values > values[0] * dims * np.finfo(float).eps if values[0] > 0 else np.zeros(dims, bool)
    return Whitening(n, scale, offset, sums.tolist(), components[:, real], values[real],
                     values[real] / max(np.trace(covariance), np.finfo(float).tiny))


def row_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact sum of x * y over each row of integers, as Python integers where 64 bits could overflow."""
    largest = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * x.shape[1]
    return ((x if largest < 1 << 63 else x.astype(object)) * y).sum(axis=1)


def _whiten(model: Whitening, components: int):
    low = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n for s in model.sums])      # what the sums exceed n * low by
    rest_square = sum(int(r) ** 2 for r in rest)
    matrix = model.vectors[:, :components] / np.sqrt(model.values[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch.column("vector"), model.dims, model.scale, model.offset) - low
            deviation = [model.n ** 2 * int(q) - 2 * model.n * int(r) + rest_square
                         for q, r in zip(row_sums(x, x), row_sums(x, rest))]
            white = (x - rest / model.n) @ matrix
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([Decimal(v) for v in deviation], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * matrix.shape[1], white.ravel())],
                ["id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, model: Whitening | None, components: int = 32, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: ``id_col``, deviation and the list whitened.

    deviation is the exact sum over dimensions of (n * x - sum)**2. whitened
    holds the vector's place on each component over the component's standard
    deviation, for at most ``components`` of them. Without a model there are
    no usable vectors, hence no rows. Repeated and null ids are rows like others.
    """
    schema = "id long, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    ship_package(vectors.sparkSession)
    vector = F.col("vector")
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .where(usable(vector) & (F.size(vector) == model.dims))
            .mapInArrow(_whiten(model, components), schema).withColumnRenamed("id", id_col))


def identity_error(whitened: DataFrame) -> float:
    """Largest distance of the whitened vectors' covariance from the identity, 0 without any.

    Each task adds up the products of its own vectors.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                white = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1)
                white = np.column_stack([white, np.ones(len(white))])
                total = total + white.T @ white
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (i, j, total)], ["i", "j", "total"])

    found = (whitened.select("whitened").mapInArrow(products, "i long, j long, total double")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow())
    size = max(found.column("i").to_pylist(), default=0)
    if not size:
        return 0.0
    total = np.zeros((size + 1, size + 1))
    total[found.column("i").to_numpy(), found.column("j").to_numpy()] = found.column("total").to_numpy()
    covariance = total[:-1, :-1] / total[-1, -1] - np.outer(total[:-1, -1], total[:-1, -1]) / total[-1, -1] ** 2
    return float(np.abs(covariance - np.eye(size)).max())
