"""Whitening of embeddings: rotated and scaled, so that their dimensions are uncorrelated with variance 1.

Entries are taken as whole numbers, so the covariance is exact whatever the order in which tasks add it up.
Each task cuts the numbers of a block of rows into bits and packs one bit of one dimension over 64 rows into
a word. Two dimensions' cross-product is then the number of bits that their words share, weighted by the
bits' values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import saved

STEPS = 64  # whole numbers per unit of an embedding
ORIGIN = 1_000_000  # the whole number that stands for 0
BLOCK_ROWS = 8192  # rows whose bits are packed together
SUM = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What was learned from n distinct vectors: per dimension their sum, and for each component, by falling
    variance, its direction over its standard deviation and its share of the whole variance."""

    n: int
    sums: list[int]
    weights: np.ndarray  # dimensions x components
    explained: np.ndarray
    identity_error: float = 0.0


def whole_numbers(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, x): vectors in whole numbers; those that are null or hold a null, NaN or infinite entry are left out."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    return embeddings.where(vector.isNotNull() & finite).select(F.col(id_column), x.alias("x"))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of whole numbers; a shorter vector has zeros at its end."""
    flat, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if len(flat) == len(sizes) * dimensions and (sizes == dimensions).all():
        return flat.reshape(len(sizes), dimensions)
    out = np.full((len(sizes), dimensions), ORIGIN)
    out[np.arange(dimensions) < sizes[:, None]] = flat
    return out


def bit_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of 64 rows for every bit of every dimension, with the dimension and the place of that bit."""
    rows = np.zeros((-len(numbers) % 64 + len(numbers), numbers.shape[1]), np.int64)
    rows[: len(numbers)] = numbers
    widths = [int(top).bit_length() for top in numbers.max(axis=0)]
    dimension = np.repeat(np.arange(len(widths)), widths)
    place = np.concatenate([np.arange(w) for w in widths])
    words = np.empty((len(place), len(rows) // 64), np.uint64)
    for i, (d, b) in enumerate(zip(dimension, place)):
        words[i] = np.packbits((rows[:, d] >> b & 1).astype(np.uint8)).view(np.uint64)
    return words, dimension, place


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of all pairs of columns, for numbers from 0 on, as Python integers."""
    words, dimension, place = bit_planes(numbers)
    out = np.zeros((numbers.shape[1],) * 2, object)
    starts, columns = np.flatnonzero(np.diff(dimension, prepend=-1)), np.unique(dimension)
    small = 2 * int(place.max(initial=0)) + len(numbers).bit_length() + 3 < 63
    weights = 1 << (place if small else place.astype(object))
    for word, d, b in zip(words, dimension, place):
        shared = np.bitwise_count(word & words).sum(axis=1, dtype=np.int64)
        out[d, columns] += np.add.reduceat(shared * weights, starts).astype(object) << int(b)
    return out


def scatter(embeddings: DataFrame, dimensions: int) -> list[list[int]]:
    """Exact sums over all rows of the products of all pairs of entries, where each vector has one more entry, 1.

    The last row so holds the entries' sums and the number of rows. A task adds up its own blocks and
    hands on one row per dimension; only this matrix, whose size the dimensions set, reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            x = matrix(batch.column(0), dimensions)
            for block in (x[i : i + BLOCK_ROWS] for i in range(0, len(x), BLOCK_ROWS)):
                low = block.min(axis=0)
                part = cross_products(np.column_stack([block - low, np.ones(len(block), np.int64)]))
                low = np.append(low.astype(object), 0)
                total += part + np.outer(low, part[-1]) + np.outer(part[-1], low) + len(block) * np.outer(low, low)
        rows = pa.array([[Decimal(int(v)) for v in row] for row in total], pa.list_(SUM))
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions + 1), pa.int32()), rows], names=["i", "products"])

    parts = embeddings.select("x").mapInArrow(run, "i int, products array<decimal(38,0)>")
    sums = parts.select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").cast("decimal(38,0)").alias("v"))
    out = [[0] * (dimensions + 1) for _ in range(dimensions + 1)]
    for r in sums.collect():
        out[r.i][r.j] = int(r.v)
    return out


def fit(vectors: DataFrame, components: int = 16, least_share: float = 1e-11) -> Whitening | None:
    """Learn from the distinct vectors of whole_numbers(); None if there are none.

    Components with less than least_share of the greatest variance are noise of the arithmetic, or constant,
    and are left out; equal vectors alone have no component.
    """
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    dimensions = distinct.agg(F.max(F.size("x"))).first()[0]
    if dimensions is None:
        return None
    products = np.array(scatter(distinct, dimensions), object)
    n, sums = int(products[-1, -1]), products[-1, :-1]
    centred = n * products[:-1, :-1] - np.outer(sums, sums)  # exact: n * n times the covariance
    covariance = (centred / n**2).astype(float)
    values, directions = np.linalg.eigh(covariance) if dimensions else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-values)[:components] if values[i] > least_share * values.max() > 0]
    model = Whitening(n, list(sums), directions[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(covariance), 1e-300))
    return Whitening(model.n, model.sums, model.weights, model.explained, identity_error(distinct, model))


def centred(x: np.ndarray, model: Whitening) -> np.ndarray:
    """x minus the mean, where whole parts are subtracted first, as they are exact."""
    whole = np.array([s // model.n for s in model.sums], np.int64)
    return (x - whole) - np.array([s % model.n / model.n for s in model.sums])


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity, measured on all of them."""
    k = len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = np.column_stack([centred(matrix(batch.column(0), len(model.sums)), model) @ model.weights, np.ones(batch.num_rows)])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["products"])

    if not k:
        return 0.0
    parts = distinct.mapInArrow(run, "products array<double>").select(F.posexplode("products").alias("i", "v"))
    sums = dict(map(tuple, parts.groupBy("i").agg(F.sum("v")).collect()))
    total = np.array([sums[i] for i in range((k + 1) ** 2)]).reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Per vector of whole_numbers(): its id, deviation and whitened, one number per component.

    deviation is n * n times the squared distance from the mean, exact. Repeated rows stay, each with its
    result; without a model there are no rows. Columns of the embeddings other than the id are not carried.
    """
    id_type = vectors.schema.fields[0]
    schema = f"`{id_type.name}` {id_type.dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), len(model.sums))
            whole = np.array([s // model.n for s in model.sums], np.int64)
            rest = [s % model.n for s in model.sums]  # n * x - sum = n * (x - whole) - rest
            far = (int(np.abs(x - whole).max(initial=0)) + 1) * model.n
            number = np.int64 if far * far * max(1, len(rest)) < 2**63 else object
            off = model.n * (x - whole).astype(number) - np.array(rest, number)
            deviation = pa.array([Decimal(int(v)) for v in (off * off).sum(axis=1)], SUM)
            white = centred(x, model) @ model.weights
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(white), pa.list_(pa.float64()))], names=[id_type.name, "deviation", "whitened"])

    return vectors.mapInArrow(run, schema)
