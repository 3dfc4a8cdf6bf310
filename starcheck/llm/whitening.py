"""Whitening of vectors, fitted on distinct vectors with their multiplicity as weight.

Identical vectors are grouped first.  The fit gives each distinct vector its count as
weight, or one, so that copies don't pull the components towards themselves.  Tasks add
up centred products of their vectors; Spark sums these, and only one matrix for each
vector length reaches the driver.  Each distinct vector is whitened once and joined back
to its rows.

Vectors that are null, or hold a null or non-finite entry, are left out, and so are empty
ones.  Vectors of different lengths are fitted apart.  Components without variance are
left out: a table with a single distinct vector has none, and gives no rows, as an empty
table does.  Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.llm.exact_search import finite
from starcheck.session import cut_lineage

# Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12
RESULT = "x array<long>, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


@dataclass
class Fit:
    """What whitening needs to know of the vectors of one length."""

    n: float
    sums: np.ndarray
    components: np.ndarray | None = None  # a column each, scaled to unit variance
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of each vector length, and their vectors as a matrix of longs."""
    sizes = batch["x"].value_lengths().to_numpy()
    for dims in np.unique(sizes):
        part = batch.take(pa.array(np.flatnonzero(sizes == dims)))
        yield part, part["x"].flatten().to_numpy().reshape(-1, dims)


def _totals(vectors: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each vector length, the sum of ``terms`` (an array for some vectors and their weights) over all vectors."""

    def add(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for dims, part in parts:
            total[dims] = total.get(dims, 0) + part
        for dims, values in total.items():
            yield pa.record_batch([pa.array([dims]), pa.array([values])], names=["dims", "total"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in _by_length(batch))
        yield from add((x.shape[1], terms(x, part["weight"].to_numpy()).ravel()) for part, x in parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        yield from add((dims.as_py(), total.values.to_numpy()) for dims, total in rows)

    # Each task gives one row for a vector length; these are added up in two steps.
    columns, tasks = "dims long, total array<double>", vectors.rdd.getNumPartitions()
    summed = vectors.mapInArrow(read, columns).repartition(math.isqrt(tasks) + 1).mapInArrow(merge, columns)
    table = summed.repartition(1).mapInArrow(merge, columns).toArrow()
    return {dims.as_py(): total.values.to_numpy() for dims, total in zip(table["dims"], table["total"], strict=True)}


def fit(vectors: DataFrame, k: int) -> dict[int, Fit]:
    """The first k whitening components of distinct vectors (x, weight), for each vector length."""
    sums = _totals(vectors, lambda x, weight: np.append(weight.sum(), weight @ x).astype(float))
    fits = {dims: Fit(total[0], total[1:]) for dims, total in sums.items()}

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        own = fits[x.shape[1]]
        centred = x - own.sums / own.n
        return (centred * weight[:, None]).T @ centred

    for dims, total in _totals(vectors, products).items():
        values, directions = np.linalg.eigh(total.reshape(dims, dims) / fits[dims].n)
        largest = np.argsort(-values, kind="stable")[:k]
        largest = largest[values[largest] > LEAST_SHARE * values.sum()] if values.sum() > 0 else largest[:0]
        directions = directions[:, largest]
        if len(largest):  # the largest entry is positive, so that reruns agree
            directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(largest))])
        fits[dims].components = directions / np.sqrt(values[largest])
        fits[dims].explained = values[largest] / values.sum() if len(largest) else values[:0]

    def whitened_products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), fits[x.shape[1]].whiten(x)])
        return (z * weight[:, None]).T @ z

    for dims, total in _totals(vectors, whitened_products).items():
        size = len(fits[dims].explained) + 1
        moments = total.reshape(size, size) / fits[dims].n
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        fits[dims].identity_error = float(np.abs(covariance - np.eye(size - 1)).max(initial=0))
    return fits


def whitened(vectors: DataFrame, k: int = 4, by_count: bool = True) -> DataFrame:
    """Each id with its whitened vector, for a table of ``id`` and ``x`` (integers).

    The fit weighs distinct vectors by their count, or all alike.  Returns id, n (the sum
    of weights), deviation, whitened and explained (arrays of up to k components, each
    with its share of the variance) and identity_error, how far the covariance of the
    whitened vectors is from the identity.  ``deviation`` is the squared distance from the
    mean, times the square of n: a whole number, null beyond the range of a long.
    """
    vectors = vectors.where(F.size("x") > 0).select("id", "x")
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = cut_lineage(vectors.groupBy("x").agg(weight.alias("weight")))
    fits = fit(distinct, k)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _by_length(batch):
                own, rows = fits[x.shape[1]], len(part)
                n, sums = np.int64(own.n), own.sums.astype(np.int64)
                rough = ((own.n * x.astype(float) - own.sums) ** 2).sum(1)
                exact = ((n * x - sums) ** 2).sum(1)  # overflow on the way cancels out where the result fits
                z = own.whiten(x)
                lists = [
                    pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * z.shape[1], values.ravel())
                    for values in (z, np.tile(own.explained, (rows, 1)))
                ]
                error = np.full(rows, own.identity_error)
                yield pa.record_batch(
                    [part["x"], np.full(rows, n), pa.array(exact, mask=rough >= 2.0**63), *lists, error],
                    names=["x", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    once = distinct.mapInArrow(read, RESULT).withColumnRenamed("x", "_x")
    return vectors.join(once, F.col("x") == F.col("_x")).drop("x", "_x")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitening components of each embedding in steps of 1/256, fitted on distinct vectors."""
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(finite("embedding"))
    found = whitened(vectors.select(F.col("vec_id").alias("id"), whole.alias("x")), k=4, by_count=False)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return each.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"),
        "identity_error",
    )
