"""Mix sources to target weights by systematic sampling of their documents.

Each source gets a target number of words.  Every document of a source then
expects the same number of copies, target / source size.  Walking through the
source's documents, these expectations add up to a running total that starts at
one random offset; a document is emitted once for each whole number that the
total crosses on it.  So each document gets its expected number of copies,
rounded down or up, and the source's words come near the target.

The walk goes from short documents to long ones, which keeps the rounding of
long documents from adding up.  No task walks a whole source: documents lie in
cells of similar size, each cell ranks its own documents, and a small table of
cell counts says where in the walk each cell begins.

Null texts have size 0, null sources form a source of their own, an empty table
gives an empty mix, and columns other than those named are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcheck.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# A cell holds documents whose sizes differ by less than a fifth; each such
# class is split over this many cells so that equal sizes don't meet in a task.
CELLS_PER_CLASS = 64


def word_count(text: str) -> F.Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float, max_repeat: float) -> DataFrame:
    """Share out ``budget`` times all words among sources by weight.

    ``sources`` has source, source_size and weight (above 0).  No target exceeds
    ``max_repeat`` times its source's size: what is above is shared again among
    the other sources by weight.  Adds ``target``.  One row a source is sorted
    in one task; it can spill.
    """
    cap = F.col("source_size") * F.lit(float(max_repeat))
    everything = Window.partitionBy()
    # Sources reach their cap in the order of cap / weight.  The first that doesn't
    # reach it fixes the words per weight for itself and all that follow.
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(everything) * F.lit(float(budget)) - (F.sum("_cap").over(filling) - F.col("_cap"))) / (
        F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    capped = F.col("_cap") <= F.col("_level") * F.col("weight")
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_level", level)
        .withColumn("_shared", F.max(F.when(~capped, F.col("_level"))).over(everything))
        .withColumn("target", F.when(capped, F.col("_cap")).otherwise(F.col("_shared") * F.col("weight")))
        .drop("_cap", "_level", "_shared")
    )


def copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sizes`` has doc_id, source and size, ``targets`` source, source_size and
    target.  Returns doc_id, source, size, source_size, target and copies.
    """
    cell = F.floor(4 * F.log2(F.col("size") + 1)) * CELLS_PER_CLASS + F.pmod(
        F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS_PER_CLASS)
    )
    placed = sizes.select("doc_id", "source", "size", cell.cast("long").alias("cell"))
    ranked = placed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("source", "cell").orderBy("size", "doc_id"))
    )
    held = placed.groupBy("source", "cell").agg(F.count("*").alias("_held"))
    begins = held.select(
        F.col("source").alias("_source"),
        F.col("cell").alias("_cell"),
        (F.sum("_held").over(Window.partitionBy("source").orderBy("cell")) - F.col("_held")).alias("_before"),
    )
    rates = targets.select(
        F.col("source").alias("_of"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"),
        (F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("_offset"),
    )
    place = F.col("_before") + F.col("_rank")
    crossed = F.floor(F.col("_rate") * place + F.col("_offset")) - F.floor(
        F.col("_rate") * (place - 1) + F.col("_offset")
    )
    starts = begins.join(rates, F.col("_source").eqNullSafe(F.col("_of")))
    return ranked.join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell"))
    ).select("doc_id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    budget: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Copies of every document for a mix of all sources.

    Sources in code-point order (null last) take the weights in turn, over and
    over.  The mix holds ``budget`` times the words of ``docs``, and no source is
    repeated more than ``max_repeat`` times.  Reruns give the same mix.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (turn % len(weights) + 1).cast("int")))
    )
    return copies(sizes, source_targets(sources, budget, max_repeat), seed)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's row, columns unchanged, once for each copy taken."""
    taken = mix(docs, **options).where("copies > 0").select(F.col("doc_id").alias("_taken"), "copies")
    again = F.explode(F.sequence(F.lit(1), taken["copies"].cast("int")))
    return docs.join(taken, docs["doc_id"] == taken["_taken"]).select(docs["*"], again.alias("_copy")).select(docs["*"])


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document of the documents table."""
    mixed = mix(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
