"""Whiten embeddings: components without correlation, each with unit variance.

Components are found with integers.  An entry ``c`` becomes ``floor(64 * c)``; the bits
of a dimension's values, shifted to start at zero, are laid out as planes with one bit
for each row and packed into 64-bit words.  Two planes have as many rows in common as
their AND has bits, so the weighted bit counts of all pairs of planes give the exact sum
of products of every pair of dimensions.  Spark adds these sums up, and the driver
centres them as integers before it takes the eigenvectors: no digit is lost to a large
mean, and neither partitions nor the order of rows change the result.

Only vectors of one length can share components: the most frequent length, unless it is
named.  Vectors of another length, null or empty ones, and those with a null, non-finite
or huge entry (``HUGE`` and more) are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps of an integer entry for a difference of 1.
SCALE = 64
#: Entries of this size and above count as non-finite; sums of products then fit 38 digits.
HUGE = 2.0**34
#: Components to return.
COMPONENTS = 32
#: A component with less than this share of the largest variance has none that doubles can tell from zero.
LEAST_VARIANCE = 1e-12


class Whitener(NamedTuple):
    """What all vectors share: their number, the sum of each dimension, and the components."""

    n: int
    sums: list[int]  # of the integer entries
    axes: np.ndarray  # a column for each component
    variances: np.ndarray
    explained: np.ndarray


def _entries(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and ``floor(SCALE * entry)`` of theirs."""
    place = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(vectors.take(pa.array(place))).cast(pa.float64())
    values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = (np.abs(values) < HUGE).all(1)
    return place[usable], np.floor(SCALE * values[usable]).astype(np.int64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of each two columns of integers, as Python integers.

    A column of ones comes first: its row holds the number of rows and the sums.
    """
    n, size = values.shape
    low = np.concatenate([[0], values.min(0)])
    shifted = np.concatenate([np.ones((n, 1), np.int64), values - low[1:]], 1).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((size + 1, bits, -(-n // 64) * 8), np.uint8)
    for bit in range(bits):
        planes[:, bit, : -(-n // 8)] = np.packbits(((shifted >> bit) & 1).astype(np.uint8), axis=1)
    planes = planes.view(np.uint64).reshape((size + 1) * bits, -1)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        common[k, k:] = common[k:, k] = np.bitwise_count(planes[k:] & plane).sum(1, dtype=np.int64)
    # Sums that might leave 64 bits are taken with Python integers.
    weights = np.array([1 << bit for bit in range(bits)], np.int64 if 2 * bits + n.bit_length() < 63 else object)
    halves = weights @ common.reshape(size + 1, bits, -1).astype(weights.dtype)
    total = (halves.reshape(size + 1, size + 1, bits) @ weights).astype(object)
    low = low.astype(object)
    return total + np.outer(low, total[0]) + np.outer(total[0], low) + n * np.outer(low, low)


def _vector_length(vectors: DataFrame) -> int:
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().where("length > 0")
    top = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return top.length if top else 0


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS, size: int | None = None) -> Whitener:
    """Components of all usable ``vectors`` (``embedding``), by falling variance.

    What reaches the driver depends on the length of a vector, not on their number.  A
    component without variance can't be scaled to unit variance and is left out.
    """
    size = size or _vector_length(vectors)
    if not size:
        return Whitener(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    upper = np.triu_indices(size + 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, values = _entries(batch.column(0), size)
            if len(values):
                found = cross_products(values)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in upper), pa.array(total[upper].tolist(), pa.decimal128(38, 0))], ["a", "b", "total"])

    parts = vectors.select("embedding").mapInArrow(multiply, "a int, b int, total decimal(38,0)")
    products = np.zeros((size + 1, size + 1), object)
    for r in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        products[r.a, r.b] = products[r.b, r.a] = int(r.total)
    n, sums = products[0, 0], products[0, 1:]
    if not n:
        return Whitener(0, [0] * size, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    centred = n * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)]
    return Whitener(n, sums.tolist(), axes[:, order], variances[order], variances[order] / np.trace(covariance))


def _deviations(values: np.ndarray, whitener: Whitener) -> tuple[np.ndarray, np.ndarray]:
    """Each entry less its mean, and the exact sum of squares of ``n * entry - sum``.

    Arithmetic modulo 2**64 gives every sum below 2**63 exactly; the others are masked.
    """
    n, rest = whitener.n, [s % whitener.n for s in whitener.sums]
    centred = (values - np.array([s // n for s in whitener.sums], np.int64)) - np.array(rest) / n
    scaled = values * np.int64(n) - np.array([(s + 2**63) % 2**64 - 2**63 for s in whitener.sums], np.int64)
    exact = (scaled * scaled).sum(1)
    return centred, np.ma.array(exact, mask=(exact < 0) | ((centred**2).sum(1) * float(n) ** 2 > 1.01 * 2.0**63))


def whiten(vectors: DataFrame, whitener: Whitener) -> DataFrame:
    """``vec_id, deviation, whitened`` of every usable row of ``vectors`` (``vec_id, embedding``).

    ``whitened`` holds a value for each component.  ``deviation`` is the sum over
    dimensions of ``(n * x - S) ** 2``, with ``S`` the dimension's sum of all ``n`` vectors;
    it is null where it doesn't fit a long.  Repeated rows each give a row, other columns
    are ignored, and an empty table gives an empty result.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(whitener)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches if w.n else ():
            place, values = _entries(batch.column(1), len(w.sums))
            if len(place):
                centred, deviation = _deviations(values, w)
                scores = centred @ (w.axes / np.sqrt(w.variances))
                lists = pa.ListArray.from_arrays(np.arange(len(place) + 1, dtype=np.int32) * scores.shape[1], scores.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(place)), pa.array(deviation.data, mask=np.ma.getmaskarray(deviation)), lists], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened``, less the identity."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            rows = pc.list_flatten(batch.column(0)).to_numpy().reshape(-1, components)
            rows = np.concatenate([np.ones((len(rows), 1)), rows], 1)
            total += rows.T @ rows
        a, b = np.indices(total.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "total"])

    sums = whitened.select("whitened").mapInArrow(multiply, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    products = np.zeros((components + 1, components + 1))
    for r in sums.collect():
        products[r.a, r.b] = r.total
    if not components or not products[0, 0]:
        return 0.0
    means = products[0, 1:] / products[0, 0]
    return float(np.abs(products[1:, 1:] / products[0, 0] - np.outer(means, means) - np.eye(components)).max())


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """A row for each embedding and component: its whitened value, and how well the whitening holds."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    whitener = learn_whitening(vectors)
    whitened = whiten(vectors, whitener)
    error = identity_error(whitened, len(whitener.variances))
    explained = F.array(*map(F.lit, whitener.explained.tolist())).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitener.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
