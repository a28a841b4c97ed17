"""Whiten embeddings with exact covariances from bit-sliced cross-products.

Vector entries become whole numbers. Each task shifts them to start at zero and packs bit
``b`` of every dimension, over many rows, into 64-bit words. The number of rows where two
such bit planes are both set is a popcount of their AND, and these counts, weighted by
powers of two, are the sums of products of any two dimensions. They are exact at any number
of rows, and so is the centred covariance that the eigenvectors are taken from.

One task holds one batch of rows. What reaches the driver grows with the square of the
number of dimensions, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, read_table, saved

SCALE = 256
COMPONENTS = 4
PACKED_ROWS = 1 << 15
# Counts of up to so many neighbouring powers of two go into one 64-bit sum.
FOLDED = 16
LONG = 1 << 63


def bit_planes(values: np.ndarray, low: int, planes: int) -> np.ndarray:
    """``[b, i]``: bit ``b`` of ``values[:, i] - low`` for all rows, as 64-bit words. One more
    dimension is 1 in every row; its products are the sums of the others."""
    rows, dims = values.shape
    shifted = np.ones((rows, dims + 1), np.uint64)
    shifted[:, :dims] = values.astype(np.int64).view(np.uint64) - np.uint64(low % (1 << 64))
    packed = np.zeros((planes, dims + 1, 8 * -(-rows // 64)), np.uint8)
    for b in range(planes):
        bits = np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0)
        packed[b, :, :len(bits)] = bits.T
    return packed.view(np.uint64)


def joint_counts(packed: np.ndarray) -> np.ndarray:
    """``[w, i, j]``: in how many rows bits of dimensions ``i`` and ``j`` whose places add up
    to ``w`` are both set."""
    planes, dims, _ = packed.shape
    counts = np.zeros((2 * planes - 1, dims, dims), np.int64)
    for a in range(planes):
        for i in range(dims):
            both = np.bitwise_count(packed[a:] & packed[a, i]).sum(axis=2, dtype=np.int64)
            counts[2 * a:a + planes, i] += both
            counts[2 * a + 1:a + planes, :, i] += both[1:]
    return counts


@dataclass
class Whitening:
    """``n`` different vectors with sums ``sums``; the directions that whiten them, one per
    column (null ones have no variance), and the share of the variance that each explains."""
    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]

    def centred(self, values: np.ndarray) -> np.ndarray:
        """``n * values - sums``, as Python numbers where 64 bits are too few."""
        largest = max([abs(s) for s in self.sums] + [self.n * abs(int(v)) for v in (values.max(initial=0), values.min(initial=0))])
        exact = np.int64 if 2 * largest < LONG else object
        return values.astype(exact) * self.n - np.array(self.sums, exact)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ self.directions


def _deviation(centred: np.ndarray) -> list[int | None]:
    """The sum of squares of each row; null beyond 64 bits."""
    largest = int(abs(centred).max(initial=0))
    if centred.shape[1] * largest ** 2 >= LONG:
        centred = centred.astype(object)
    return [int(total) if total < LONG else None for total in (centred ** 2).sum(axis=1)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(fit: DataFrame, dims: int, low: int, high: int) -> tuple[int, list[int], np.ndarray]:
    """The number of rows of ``fit``, the sum of each dimension of ``x`` and the sums of
    products of any two, after ``low`` is taken from every entry, as Python integers."""
    planes = max(1, (high - low).bit_length())
    names = ["i", "j", "power", "total"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2 * planes - 1, dims + 1, dims + 1), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0))
            for at in range(0, len(values), PACKED_ROWS):
                counts += joint_counts(bit_planes(values[at:at + PACKED_ROWS], low, planes))
        for power in range(0, len(counts), FOLDED):
            part = counts[power:power + FOLDED]
            total = (part << np.arange(len(part))[:, None, None]).sum(axis=0)
            i, j = np.nonzero(np.triu(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(np.full(len(i), power)), pa.array(total[i, j])], names)

    totals = (fit.select("x").mapInArrow(run, "i bigint, j bigint, power bigint, total bigint")
              .groupBy("i", "j", "power").agg(F.sum("total").alias("total")).collect())
    products = np.zeros((dims + 1, dims + 1), object)
    for r in totals:
        products[r.i, r.j] += r.total << r.power
    products += np.triu(products, 1).T
    return products[dims, dims], products[dims, :dims].tolist(), products[:dims, :dims]


def fit_whitening(fit: DataFrame, dims: int, low: int, high: int, components: int) -> Whitening:
    """Centre the cross-products as integers, then take their eigenvectors."""
    n, sums, products = cross_products(fit, dims, low, high)
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = covariance.trace()
    varies = values > dims * np.finfo(np.float64).eps * max(values[0], 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        directions = np.where(varies, vectors / np.sqrt(values), np.nan)
    return Whitening(n, [s + n * low for s in sums], directions, [v / trace if ok else 0.0 for v, ok in zip(values.tolist(), varies, strict=True)])


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most. Null if
    no component varies."""
    k = int((~np.isnan(model.directions[0])).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            rows = model.whitened(model.centred(_matrix(batch.column(0))))[:, :k]
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], ["at", "total"])

    sums = fit.select("x").mapInArrow(run, "at bigint, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    return max((abs(r.total / model.n - (r["at"] % (k + 1) == 0)) for r in sums), default=None)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * entry)`` of each entry, held within 64 bits; null where the vector or
    an entry is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * scale)))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: each vector
    in the directions of largest variance, scaled to variance one.

    The ``n`` different vectors of whole numbers weigh the same, however often they repeat.
    ``deviation`` is the squared distance from their sum, after multiplication by ``n``; it
    is null beyond 64 bits. Rows without a finite vector are left out, and so are those
    whose length is not the usual one (of equally usual ones, the longer). Ids may be null
    or repeat. A component without variance has no ``whitened`` value.
    """
    known = vectors.select(F.col(key).alias("vec_id"), whole_numbers(F.col(vector), scale).alias("x")).where(F.size("x") > 0)
    usual = (known.groupBy(F.size("x").alias("dims")).agg(F.count("*").alias("rows"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high"))
             .orderBy(F.desc("rows"), F.desc("dims")).first())
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if usual is None:
        return known.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in zip(columns[1:], ["int", "bigint", "bigint", "double", "double", "double"], strict=True)))
    dims, low, high = usual["dims"], usual["low"], usual["high"]
    known = known.where(F.size("x") == dims)
    narrow = next(t for t, bits in (("smallint", 15), ("int", 31), ("bigint", 63)) if -(1 << bits) <= low and high < 1 << bits)
    fit = saved(known.select(F.col("x").cast(f"array<{narrow}>").alias("x")).distinct(), "different-vectors")
    model = fit_whitening(fit, dims, low, high, components)
    error = identity_error(fit, model)

    def make():
        def apply(batch: pa.Array) -> pa.Array:
            centred = model.centred(_matrix(batch))
            rows = pa.array(model.whitened(centred).ravel(), from_pandas=True)
            width = model.directions.shape[1]
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * width)
            parts = pa.StructArray.from_arrays([pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch))), rows], ["component", "whitened"])
            return pa.StructArray.from_arrays([pa.array(_deviation(centred), pa.int64()), pa.ListArray.from_arrays(ends, parts)], ["deviation", "parts"])

        return apply

    scored = known.select("vec_id", batch_udf(make, "deviation bigint, parts array<struct<component:int,whitened:double>>")("x").alias("s"))
    return (scored.select("vec_id", "s.deviation", F.inline("s.parts"))
            .withColumns({"n": F.lit(model.n).cast("bigint"), "explained": F.get(F.array(*map(F.lit, model.explained)), F.col("component") - 1),
                          "identity_error": F.lit(error).cast("double")}).select(columns))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their four directions of largest variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
