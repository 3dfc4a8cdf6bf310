"""Exact search for the largest inner products, by columnar branch-and-bound.

Vectors are turned into integers, so scores are exact and ties are real.  Queries
and candidates meet in blocks.  Within a pair of blocks the candidates lie in
vertical layout, one array a dimension.  A query adds up its products a few
dimensions at a time, its heaviest ones first.  What the rest can still add is
bounded by the mass left in query and candidate; candidates that can no longer
reach the k best are compacted away.

Vectors that are null, or hold a null or non-finite component, take no part, and
vectors of different lengths are never compared.  Ids must be unique and scores
must fit a long.  Every query meets every candidate: the work grows with the
product of both, and each block is copied once for each block it meets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 8192
DIMENSIONS_AT_ONCE = 8


def finite(vector: str) -> F.Column:
    """Whether a vector has components, all of them numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """A list column of equal-length vectors as a matrix of doubles."""
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def best(query: np.ndarray, columns: np.ndarray, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that may be among the k best for a query, and their scores.

    ``columns`` has a row for each dimension, ``left`` each candidate's squared mass.
    All candidates that tie with the k-th are returned.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive, score, mass = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype), left.copy()
    for begin in range(0, len(order), DIMENSIONS_AT_ONCE):
        dims = order[begin : begin + DIMENSIONS_AT_ONCE]
        block = columns[dims] if len(alive) == columns.shape[1] else columns[np.ix_(dims, alive)]
        score = score + query[dims] @ block
        rest = order[begin + DIMENSIONS_AT_ONCE :]
        mass = np.maximum(mass - (block.astype(np.float64) ** 2).sum(0), 0)
        if len(alive) > k:
            # a little slack keeps rounding in the bound from losing a candidate
            reach = np.sqrt(mass * (query[rest].astype(np.float64) ** 2).sum()) * (1 + 1e-9) + (1e-3 if len(rest) else 0)
            least = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            stay = score + reach >= least
            alive, score, mass = alive[stay], score[stay], mass[stay]
    return alive, score


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k candidates of largest inner product for each query, other than itself.

    Both tables have id and vector (of integers).  Returns query_id, rank from 1,
    id and score; ties go to the smaller id.
    """

    def meet(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = []
        if len(queries) and len(candidates):
            dims = queries["dims"][0].as_py()
            asked, held = matrix(queries["vector"], dims), matrix(candidates["vector"], dims)
            if np.abs(asked).max() * np.abs(held).max() * dims >= 2.0**53:  # doubles would round
                asked, held = asked.astype(np.int64), held.astype(np.int64)
            ids, columns = candidates["id"].to_numpy(), np.ascontiguousarray(held.T)
            mass = (held.astype(np.float64) ** 2).sum(1)
            for own, query in zip(queries["id"].to_numpy(), asked, strict=True):
                at, score = best(query, columns, mass, k + 1)  # one more, for the query itself
                other = ids[at] != own
                at, score = at[other], score[other]
                first = np.lexsort((ids[at], -score))[:k]
                found.append([np.full(len(first), own), ids[at[first]], score[first].astype(np.int64)])
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "id", "score"])

    def blocks(table: DataFrame, size: int) -> int:
        return max(1, math.ceil(table.count() / size))

    n_queries, n_candidates = blocks(queries, QUERY_BLOCK), blocks(vectors, CANDIDATE_BLOCK)

    def placed(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return table.select(
            F.col("id").cast("long"),
            "vector",
            F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    keys = ["dims", "query_block", "candidate_block"]
    near = (
        placed(queries, "query_block", n_queries, "candidate_block", n_candidates)
        .groupBy(*keys)
        .cogroup(placed(vectors, "candidate_block", n_candidates, "query_block", n_queries).groupBy(*keys))
        .applyInArrow(meet, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 largest integer inner products for one embedding in a hundred, against all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = (
        spark.read.parquet(f"{source_dir}/embeddings.parquet")
        .where(finite("embedding"))
        .select(F.col("vec_id").alias("id"), whole.alias("vector"))
    )
    found = top_products(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
