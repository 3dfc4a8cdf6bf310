"""Approximate nearest neighbours by cosine: NN-descent builds a graph, queries walk it greedily.

The graph begins with neighbours in several orders of the vectors, each around a
few sampled ones.  Each
round of NN-descent then introduces the neighbours of every node to one another,
both those it chose and those that chose it, and each node keeps its best.  A
query starts from its own node and repeatedly visits the neighbours of the few best
nodes that it hasn't expanded yet, so the nodes it looks at depend on the number of
steps and not on the size of the table.  All vectors are indexed.

A larger table needs more rounds and steps for the same recall, so neither number
is fixed: rounds end when they change few edges, and steps when they change few of
the best results.

Equal vectors share one node, however many there are; a node remembers the
smallest ids it stands for, as many as a result can hold.  Vectors that are null
or zero, or hold a null or non-finite component, take no part.  Vectors of
different lengths are never compared.  Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcheck.llm.exact_search import finite
from starcheck.llm.words import buffers
from starcheck.session import cut_lineage

NEIGHBOURS = 24
ORDERS, ORDER_BLOCK, PIVOTS = 8, 1024, 32
# Nodes that a query remembers, and how many of them it expands in a step.
BEAM, EXPANDED = 256, 64
# Shares of edges and of best results that may still change in the last round and step.
EDGES_SETTLED, RESULTS_SETTLED = 0.05, 0.01

EDGES = "a long, b long, score double"


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The k best distinct edges of each node; one is new if it has only come up as such."""
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    once = edges.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("new").alias("new"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def _unit(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of a list column scaled to length 1, padded to the longest, and their dimensions."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), sizes.max(initial=1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    out /= np.abs(out).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return out / np.sqrt((out**2).sum(1, keepdims=True)), sizes


def _similar(
    ids: np.ndarray, unit: np.ndarray, sizes: np.ndarray, k: int, new: np.ndarray | None = None, worst: np.ndarray | None = None
) -> list[np.ndarray]:
    """Edges from each vector to its k best among the others given.

    Two that aren't ``new`` have met before, and only what scores above a vector's ``worst`` is of use to it.
    """
    score = unit @ unit.T
    score[sizes[:, None] != sizes[None, :]] = -np.inf
    np.fill_diagonal(score, -np.inf)
    if new is not None:
        score[~(new[:, None] | new) | (score <= worst[:, None])] = -np.inf
    k = min(k, len(ids) - 1)
    if k < 1:
        return [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    near = np.argpartition(-score, k - 1, axis=1)[:, :k]
    own = np.repeat(np.arange(len(ids)), k)
    good = score[own, near.ravel()] > -np.inf
    own, near = own[good], near.ravel()[good]
    return [ids[own], ids[near], score[own, near]]


def _table(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch([np.concatenate(x) for x in zip(*parts, strict=True)], names=["a", "b", "score"])


def first_graph(nodes: DataFrame, seed: int = 0) -> DataFrame:
    """Edges between near neighbours in several orders of the nodes.

    Each order puts nodes by the nearest of ``PIVOTS`` sampled nodes, and then along
    a random line; blocks of nodes that follow one another are compared in full.
    """
    sample = nodes.select("id", "vector").orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(ORDERS * PIVOTS).toArrow()
    pivots = _unit(sample["vector"])[0] if len(sample) else np.zeros((1, 1))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit, _ = _unit(batch["vector"])
            dims = min(unit.shape[1], pivots.shape[1])
            for turn in range(ORDERS):
                cell = np.argmax(unit[:, :dims] @ pivots[turn::ORDERS, :dims].T, axis=1) if len(pivots) > turn else 0.0
                along = unit @ np.random.default_rng([seed, turn]).normal(size=unit.shape[1])
                yield pa.record_batch(
                    [np.full(len(batch), turn, np.int32), cell * 1e3 + along, batch["id"], batch["vector"]],
                    names=["turn", "place", "id", "vector"],
                )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), ORDER_BLOCK):
                part = batch.slice(begin, ORDER_BLOCK)
                yield _table([_similar(part["id"].to_numpy(), *_unit(part["vector"]), NEIGHBOURS)])

    kind = nodes.schema["vector"].dataType.simpleString()
    order = ["turn", "place", "id"]
    placed = nodes.select("id", "vector").mapInArrow(project, f"turn int, place double, id long, vector {kind}")
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return _best(ranged.mapInArrow(link, EDGES).withColumn("new", F.lit(True)), NEIGHBOURS)


def descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round of NN-descent: neighbours of each node meet, and every node keeps its best."""

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for i in range(len(batch)):
                met = batch["met"][i].values
                new, worst = met.field("new").to_numpy(zero_copy_only=False), met.field("worst").to_numpy()
                parts.append(_similar(met.field("id").to_numpy(), *_unit(met.field("vector")), NEIGHBOURS, new, worst))
            if parts:
                yield _table(parts)

    # Many nodes may choose the same one; it hears of the nearest of them.
    chosen_by = _best(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "score", "new"), NEIGHBOURS)
    around = graph.union(chosen_by.select(*graph.columns)).groupBy("a", "b").agg(F.max("new").alias("new"))
    full = F.when(F.count("*") == NEIGHBOURS, F.min("score")).otherwise(-2.0)
    worst = graph.groupBy(F.col("a").alias("_a")).agg(full.alias("worst"))
    known = nodes.select("id", "vector").join(worst, F.col("id") == F.col("_a"), "left").fillna(-2.0, "worst")
    met = (
        around.join(known, F.col("b") == F.col("id"))
        .groupBy("a")
        .agg(F.collect_list(F.struct("id", "vector", "new", "worst")).alias("met"), F.max("new").alias("any_new"))
        .where("any_new")
        .select("met")
    )
    found = met.mapInArrow(introduce, EDGES).withColumn("new", F.lit(True))
    return _best(graph.withColumn("new", F.lit(False)).union(found), NEIGHBOURS)


def build_graph(nodes: DataFrame) -> DataFrame:
    """Neighbour graph (a, b, score, new) over ``nodes`` (id, vector), after rounds until few edges change."""
    graph = cut_lineage(first_graph(nodes))
    while True:
        graph = cut_lineage(descend(graph, nodes))
        changed, edges = graph.agg(F.count_if("new"), F.count("*")).first()
        if changed <= EDGES_SETTLED * edges:
            return graph


def _cosine(a: str, b: str) -> F.Column:
    """Cosine of two vectors in double precision."""
    dot = lambda x, y: F.aggregate(
        F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda total, p: total + p
    )
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def rounded(nodes: DataFrame) -> DataFrame:
    """Nodes with a short form of their vector: direction alone, one byte a component."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit, sizes = _unit(batch["vector"])
                short = np.rint(unit * 127).astype(np.int8)
                codes = [row[:size].tobytes() for row, size in zip(short, sizes, strict=True)]
                yield pa.record_batch([batch["id"], pa.array(codes, pa.binary())], names=["id", "code"])

    return nodes.select("id", "vector").mapInArrow(read, "id long, code binary")


def _directions(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Short forms as a matrix, padded to the longest, and their dimensions."""
    data, at = buffers(column)
    sizes = np.diff(at)
    out = np.zeros((len(sizes), sizes.max(initial=1)), np.float32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = data[at[0] : at[-1]].view(np.int8)
    return out, sizes


def walk(graph: DataFrame, nodes: DataFrame, starts: DataFrame, k: int) -> DataFrame:
    """Greedy search from the nodes in ``starts`` (id), until few of the k best change: the best nodes seen (a, b, score).

    Scores on the way are those of the short forms; the caller compares what is found.
    """
    short = cut_lineage(rounded(nodes))
    # A node that very many chose leads back to the nearest of them only.
    back = _best(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "score", "new"), NEIGHBOURS)
    links = graph.select("a", "b").union(back.select("a", "b")).distinct()
    links = cut_lineage(links.select(F.col("a").alias("from"), F.col("b").alias("to")))
    asked = short.join(starts.select(F.col("id").alias("a")), F.col("id") == F.col("a")).select("a", F.col("code").alias("asked"))
    asked = cut_lineage(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (asked, of), (held, sizes) = _directions(batch["asked"]), _directions(batch["code"])
            dims = min(asked.shape[1], held.shape[1])
            score = np.where(of == sizes, np.einsum("ij,ij->i", asked[:, :dims], held[:, :dims]), -np.inf)
            yield pa.record_batch([batch["a"], batch["b"], pa.array(score.astype(np.float64))], names=["a", "b", "score"])

    seen = asked.select("a", F.col("a").alias("b"), F.lit(2.0 * 127**2).alias("score"), F.lit(True).alias("new"), F.lit(True).alias("next"))
    seen = seen.withColumn("open", F.lit(True))
    for step in count(1):
        ahead = seen.where("next").join(links, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")).distinct()
        fresh = ahead.join(seen.select("a", "b"), ["a", "b"], "left_anti")
        scored = fresh.join(short, F.col("b") == F.col("id")).join(asked, "a").select("a", "b", "asked", "code")
        scored = scored.mapInArrow(compare, EDGES).select("*", F.lit(True).alias("new"), F.lit(True).alias("open"))
        both = seen.select("a", "b", "score", F.lit(False).alias("new"), F.expr("open AND NOT next").alias("open")).union(scored)
        order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
        beam = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEAM)
        ahead_of = F.sum(F.col("open").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        ranked = cut_lineage(beam.withColumn("next", F.col("open") & (ahead_of <= EXPANDED)))
        seen = ranked.drop("rank")
        # A node is the first of its own results.  NN-descent has compared it with its neighbours'
        # neighbours already, so the first two steps can't tell whether results have settled.
        changed, best = ranked.where(F.col("rank") <= k + 1).agg(F.count_if("new"), F.count("*")).first()
        if step > 2 and changed <= RESULTS_SETTLED * best:
            return seen.select("a", "b", "score")


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One node for each distinct vector: its least id, the vector, and its k + 1 least ids."""
    cell = F.pmod(F.xxhash64("id"), F.lit(64))
    in_cell = Window.partitionBy("vector", "cell").orderBy("id")
    in_all = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("cell", cell).withColumn("n", F.row_number().over(in_cell)).where(F.col("n") <= k + 1)
    few = first.withColumn("n", F.row_number().over(in_all)).where(F.col("n") <= k + 1)
    return few.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest others found for each query: query_id, rank from 1, id and score (cosine).

    ``vectors`` has id and vector; ``queries`` holds some of its rows.
    """
    nodes = cut_lineage(distinct_vectors(vectors, k))
    own = queries.join(nodes.select(F.col("vector").alias("_vector"), F.col("id").alias("node")), F.col("vector") == F.col("_vector"))
    asked = cut_lineage(own.select(F.col("id").alias("query_id"), "node", "vector"))
    starts = asked.groupBy(F.col("node").alias("id")).agg(F.first("vector").alias("vector"))
    seen = walk(build_graph(nodes), nodes, starts, k)
    # A node's k + 1 least ids do for all queries that share it: one of them may be the query.
    held = seen.join(nodes.select(F.col("id").alias("_id"), "ids", "vector"), F.col("b") == F.col("_id"))
    held = held.join(starts.select(F.col("id").alias("_start"), F.col("vector").alias("_asked")), F.col("a") == F.col("_start"))
    listed = held.select("a", _cosine("_asked", "vector").alias("score"), F.explode("ids").alias("id"))
    order = Window.partitionBy("a").orderBy(F.desc("score"), "id")
    short = listed.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")
    found = asked.join(short, F.col("node") == F.col("a")).where("id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest embeddings by cosine found for one embedding in fifty."""
    vectors = (
        spark.read.parquet(f"{source_dir}/embeddings.parquet")
        .where(finite("embedding") & F.exists("embedding", lambda x: x != 0))
        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    )
    found = nearest(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
