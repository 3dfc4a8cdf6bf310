"""Exact Jaccard join of documents on word shingles, through a matrix of shingles and groups.

Two documents are linked when their sets of word shingles have a Jaccard similarity
of at least the threshold.  Every link counts, none is left to chance:

1. Documents with equal sets are one class from here on.
2. A similar document may lack only a small share of a set.  A set that alone holds
   more shingles than that has no partner and leaves early.  One hash range of
   shingles (``SAMPLED``) is counted over all documents; most sets leave by it.
3. What stays is put into groups of similar documents: neighbours in MinHash order.
   Each group is compared within.  A few orders join most copies.
4. The matrix holds which shingles occur in which group.  A set asks with its rarest
   shingles, one of which a partner must hold, and finds the groups that may hold one.
5. At a group, the set's overlap with the union of the group's shingles bounds its
   similarity to every member.  Only a group whose bound reaches the threshold is
   opened and compared member by member.

Documents known to be connected do not ask for one another, and of two components
the smaller one asks, so a large group of copies costs little more than its size.

Null and empty texts, and texts without words, have an empty set and are linked
with nothing.  Texts with fewer words than a shingle have one shingle, all words.
Shingles are compared by 64-bit hashes.  Document ids must be unique.  An empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.llm.components import connected_components
from starcheck.llm.near_dedup import linked_within, shingle_sets, with_texts
from starcheck.llm.words import WHITE_SPACE, mix, runs
from starcheck.session import cut_lineage

# Share of all shingle hashes that are counted to find sets without partners.
SAMPLED = 0.35
# MinHash orders in which documents are grouped, and a group's bounds: documents and shingles.
ORDERS, GROUP, GROUP_SHINGLES = 3, 128, 1 << 20
# Sets that visit a group together.
VISITORS = 2048

_FACTORS = mix(np.arange(101, 101 + ORDERS, dtype=np.uint64)) | np.uint64(1)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))


def _arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The values of each list of hashes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    at = column.offsets.to_numpy()
    return np.split(column.flatten().to_numpy().view(np.uint64), at[1:-1] - at[0]) if len(column) else []


def _prints(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set (two longs) and the set's counted shingles."""
    limit = np.uint64(int(SAMPLED * 2.0**64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch["text"], WHITE_SPACE, lower=True):
                sets = shingle_sets(run, n_words)
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for f in (np.asarray, mix)]
                counted = _lists([s[: np.searchsorted(s, limit)] for s in sets])
                ids = batch["doc_id"].slice(run.begin, len(run))
                yield pa.record_batch(
                    [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0]), pa.array(sums[1]), counted],
                    names=["doc_id", "n_shingles", "print1", "print2", "counted"],
                )

    columns = "doc_id long, n_shingles long, print1 long, print2 long, counted array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, columns)


def _with_partners(printed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The classes that do not hold too many shingles alone to have a partner."""
    holders = printed.select("print1", F.explode("counted").alias("shingle")).groupBy("shingle")
    alone = holders.agg(F.min("print1").alias("holder"), F.max("print1").alias("_last")).where("holder = _last")
    alone = alone.groupBy("holder").agg(F.count("*").alias("n_alone"))
    fits = F.coalesce("n_alone", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)
    return classes.join(alone, F.col("print1") == F.col("holder"), "left").where(fits)


def _members(texts: DataFrame, n_words: int) -> DataFrame:
    """doc, its shingles and its places in the MinHash orders."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch["text"], WHITE_SPACE, lower=True):
                sets = shingle_sets(run, n_words)
                places = [np.array([mix(s * factor).min() for factor in _FACTORS], np.uint64) for s in sets]
                ids = batch["doc_id"].slice(run.begin, len(run))
                yield pa.record_batch([ids, _lists(sets), _lists(places)], names=["doc", "shingles", "places"])

    return texts.select("doc_id", "text").mapInArrow(read, "doc long, shingles array<long>, places array<long>")


def _grouped(members: DataFrame, order: list, percent: int) -> DataFrame:
    """doc, its group of neighbours in ``order``, and ``root``, a member that it reaches over links within the group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, ids = _arrays(batch["shingles"]), batch["doc"].to_numpy()
            until, begin = np.cumsum([0, *map(len, sets)]), 0
            while begin < len(ids):
                end = int(np.searchsorted(until, until[begin] + GROUP_SHINGLES, "right")) - 1
                end = min(len(ids), begin + GROUP, max(begin + 1, end))
                own = ids[begin:end]
                root = own[linked_within(sets[begin:end], percent)]
                yield pa.record_batch([own, np.full(len(own), own[0]), root], names=["doc", "group", "root"])
                begin = end

    placed = members.repartitionByRange(*order).sortWithinPartitions(*order).select("doc", "shingles")
    return placed.mapInArrow(compare, "doc long, group long, root long")


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document and another group that may hold a document similar to it.

    ``members`` has doc, group, known (component), weight (its size) and shingles.  With
    shingles in order from rare to common, the place of the first one that two sets share
    bounds how many they share.  ``reach`` is the size up to which another set can be
    similar by that bound.
    """
    rows = members.select("doc", F.explode("shingles").alias("shingle"))
    # Shingles of one document come first in the order and meet nothing.
    held = rows.groupBy(F.col("shingle").alias("_shingle")).agg(F.count("*").alias("n")).where("n > 1")
    shared = rows.join(held, F.col("shingle") == F.col("_shingle")).groupBy(F.col("doc").alias("_doc")).agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    )
    own = ["doc", "group", "known", "weight"]
    sized = members.select(*own, F.size("shingles").alias("size"))
    asked = shared.select("_doc", F.size("shared").alias("n"), F.posexplode("shared").alias("place", "rare"))
    asked = sized.join(asked, F.col("doc") == F.col("_doc")).select(
        *own, "size", F.expr(f"{100 + percent} * (n - place) div {percent} - size").alias("reach"), F.col("rare.shingle").alias("shingle")
    )
    asked = cut_lineage(asked.where(F.col("reach") * 100 >= F.col("size") * percent))
    matrix = asked.groupBy(F.col("shingle").alias("_shingle"), F.col("group").alias("at")).agg(
        F.min("size").alias("least"),
        F.max("reach").alias("farthest"),
        F.max("weight").alias("heaviest"),
        F.min("known").alias("_known"),
        F.max("known").alias("_other"),
    )
    fits = """group <> at AND weight <= heaviest AND (known <> _known OR known <> _other)
        AND size <= farthest AND least <= reach"""
    return asked.join(matrix, F.col("shingle") == F.col("_shingle")).where(fits).select("doc", "at").distinct()


def _opened(members: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents and members of the groups they visit, one for each component found there."""

    def visit(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(guests) and len(hosts):
            sets = _arrays(hosts["shingles"])
            sizes, ids, known = np.array([len(s) for s in sets]), hosts["doc"].to_numpy(), hosts["known"].to_numpy()
            union, flat = np.unique(np.concatenate(sets), return_inverse=True)
            mark = np.zeros(len(union), bool)
            for doc, component, own in zip(guests["doc"].to_numpy(), guests["known"].to_numpy(), _arrays(guests["shingles"])):
                at = np.minimum(np.searchsorted(union, own), len(union) - 1)
                at = at[union[at] == own]
                if 100 * len(at) < percent * len(own):
                    continue
                mark[at] = True
                common = np.add.reduceat(mark[flat], np.cumsum(sizes) - sizes, dtype=np.int64)
                mark[at] = False
                near = np.flatnonzero((100 * common >= percent * (len(own) + sizes - common)) & (known != component))
                near = near[np.unique(known[near], return_index=True)[1]]
                a.append(np.full(len(near), doc))
                b.append(ids[near])
        return pa.table([np.concatenate(a), np.concatenate(b)], names=["a", "b"])

    load = meetings.groupBy(F.col("at").alias("_at")).agg(F.ceil(F.count("*") / VISITORS).alias("parts"))
    part = F.pmod(F.xxhash64("_doc"), F.col("parts"))
    visits = meetings.withColumnRenamed("doc", "_doc").join(load, F.col("at") == F.col("_at")).select("_doc", "at", part.alias("part"))
    guests = members.select("doc", "known", "shingles").join(visits, F.col("doc") == F.col("_doc")).drop("_doc")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    hosts = members.join(load, F.col("group") == F.col("_at")).select("doc", "known", "shingles", F.col("group").alias("at"), parts)
    return (
        guests.toDF("doc", "known", "shingles", "at", "part")
        .groupBy("at", "part")
        .cogroup(hosts.toDF("doc", "known", "shingles", "at", "part").groupBy("at", "part"))
        .applyInArrow(visit, "a long, b long")
    )


def _components(members: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` for the documents of ``members`` that have a similar one."""
    place = lambda k: F.col("places")[k % ORDERS]
    links = None
    for k in range(ORDERS):
        found = _grouped(members, [place(k), place(k + 1), "doc"], percent).where("doc <> root").select("doc", "root")
        links = found if links is None else links.union(found)
    links = cut_lineage(links.toDF("a", "b"))
    components = connected_components(links)
    sizes = components.groupBy(F.col("component").alias("_component")).agg(F.count("*").alias("n"))
    components = components.join(sizes, F.col("component") == F.col("_component")).select("node", "component", "n")
    known = cut_lineage(
        members.join(components, F.col("doc") == F.col("node"), "left").select(
            "doc", "shingles", "places", F.coalesce("component", "doc").alias("known"), F.coalesce("n", F.lit(1)).alias("weight"), "component"
        )
    )
    # Components stand together, documents on their own by similarity.
    groups = cut_lineage(_grouped(known, ["component", place(0), place(1), "doc"], percent))
    own = groups.select(F.col("doc").alias("_doc"), "group")
    placed = cut_lineage(known.join(own, F.col("doc") == F.col("_doc")).select("doc", "group", "known", "weight", "shingles"))
    opened = _opened(placed, cut_lineage(_meetings(placed, percent)), percent)
    within = groups.where("doc <> root").select("doc", "root")
    return connected_components(links.union(within).union(opened))


def similar_documents(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the least document reached over links, for every document.

    ``percent`` is the least Jaccard similarity of linked documents, in percent.
    """
    printed = cut_lineage(_prints(docs, n_words))
    same = ["n_shingles", "print1", "print2"]
    classes = cut_lineage(printed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("least")))
    partners = cut_lineage(_with_partners(printed, classes, percent).select(F.col("least").alias("doc")))
    members = cut_lineage(_members(with_texts(docs, partners), n_words))
    components = _components(members, percent)
    settled = classes.join(components, F.col("least") == F.col("node"), "left").select(
        *(F.col(c).alias(f"_{c}") for c in same), F.coalesce("component", "least").alias("found")
    )
    alike = [F.col(c) == F.col(f"_{c}") for c in same]
    return printed.join(settled, alike, "left").select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))


def joined_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of the documents table under links of 85 % similarity on shingles of four words."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), n_words=4, percent=85)
