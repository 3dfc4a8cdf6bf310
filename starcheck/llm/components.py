"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcheck.session import cut_lineage

# Partitions whose edges one task contracts together, and edges that it holds at a time.
TOGETHER, HELD = 8, 1 << 20


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each of n nodes reaches over the edges (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _contracted(edges: DataFrame) -> DataFrame:
    """Fewer edges with the same components: each task links what it holds to the least node there."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            n += len(batch)
            if n >= HELD:
                yield link(held)
                held, n = [], 0
        if n:
            yield link(held)

    def link(held: list[np.ndarray]) -> pa.RecordBatch:
        nodes, ends = np.unique(np.concatenate(held, 1), return_inverse=True)
        root = roots(len(nodes), *ends.reshape(2, -1))
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch([nodes[moved], nodes[root[moved]]], names=["a", "b"])

    return edges.mapInArrow(contract, "a long, b long")


def _settled(edges: DataFrame) -> bool:
    """Whether every node is either linked to a single other one or is such an end itself."""
    ends = edges.selectExpr("stack(2, a, b, b, CAST(NULL AS BIGINT)) AS (node, end)")
    nodes = ends.groupBy("node").agg(
        F.min("end").alias("least"), F.max("end").alias("most"), F.count_if(F.col("end").isNull()).alias("ended")
    )
    return not nodes.agg(F.count_if(F.expr("least < most OR (least IS NOT NULL AND ended > 0)"))).first()[0]


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (large star) or smaller (small star) neighbours to its least neighbour."""
    if large:
        near = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")).withColumnRenamed("a", "_a")
    joined = near.join(least, F.col("a") == F.col("_a"))
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("_a").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of the edges (a, b).

    Stops when all edges lead to the ends of stars.  The number of rounds grows with
    the logarithm of the longest path; each round's edges are written to the shared
    checkpoint folder.  Rounds make small and large stars in
    turn, of edges that tasks have contracted over a few partitions.
    A node with very many edges is aggregated before it is joined, and the join can
    split it.  Loops and null ends are left out.
    """
    edges = cut_lineage(_contracted(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")))
    # Small stars first: a node often comes with many edges to the same few others.
    large = False
    while not _settled(edges):
        fewer = _contracted(edges.coalesce(-(-edges.rdd.getNumPartitions() // TOGETHER)))
        edges, large = cut_lineage(_star(fewer, large)), not large
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
