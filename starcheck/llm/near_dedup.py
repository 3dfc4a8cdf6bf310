"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least the threshold; linked documents form components.

1. One pass over the texts gives each document's signature.  Documents with
   equal sets are one class from here on, so exact copies cost nothing further.
2. Every class enters several trees, each ordering all signatures from another
   position on.  Neighbours in such an order share the longest prefixes: where
   signatures are dense a window of neighbours reaches deep prefixes, where they
   are sparse it goes down to ``LEAST_DEPTH`` values.  Neighbours whose
   signatures look alike form candidate clusters.  The first trees join most of
   them; the others only add links between clusters that are still apart.
3. Each cluster is settled on full shingle sets.  Members are compared until all
   are linked or all pairs are seen, so no link within a cluster is lost.
4. A large cluster, such as pages that share a template, is never held by one
   task.  Documents with equal signature values are settled in small parts first,
   which joins groups of copies.  What is still apart then meets by its rarest
   shingles: at the threshold two sets must share one of them, and a template's
   shingles are not among them.

Candidates are as complete as MinHash makes them: at similarity 0.8 a pair shares
a prefix in at least one of 20 trees with a chance above 0.9999.

Null and empty texts, and texts without words, have an empty set and are linked
with nothing.  Texts with fewer words than a shingle have one shingle, all words.
Document ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.llm.components import connected_components, roots
from starcheck.llm.words import WHITE_SPACE, Run, SpanHashes, buffers, mix, runs
from starcheck.session import cut_lineage

VALUES, LEAST_DEPTH = 80, 4
TREES = VALUES // LEAST_DEPTH
FIRST_TREES = 2
# Neighbours on each side that a signature is compared with in each tree.
WINDOW = 24
# Share of equal signature values from which two documents may be similar: five
# standard deviations below what a pair at the similarity threshold shows.
SLACK = 5.0
# Documents that one task compares in full, and documents on either side that meet by a shingle.
PART, BLOCK = 256, 2048
# How often a large cluster is dealt out in parts, and by how many signature values.
DEALS, DEALT_BY = 4, 2
FILTER_BITS = 1 << 22

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(run: Run, n_words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles."""
    spans = SpanHashes(run.word_hashes())
    begins, ends = run.first[:-1], run.first[1:]
    last = np.maximum(ends - n_words + 1, np.minimum(begins + 1, ends))  # one shingle for a short text
    starts = np.arange(len(run.starts))
    starts = starts[starts < np.repeat(last, run.counts)]
    texts = np.searchsorted(run.first, starts, "right") - 1
    hashes = spans(starts, np.minimum(starts + n_words, ends[texts]))
    at = np.searchsorted(starts, run.first)
    return [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(run))]


def signatures(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set (two longs) and the MinHash signature, a byte a value."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, signed = [np.empty(0, np.int64)], [np.empty((0, 2), np.uint64)], [np.empty((0, VALUES), np.uint8)]
            for run in runs(batch["text"], WHITE_SPACE, lower=True):
                sets = shingle_sets(run, n_words)
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                flat, at = np.concatenate(sets), (np.cumsum(size) - size)[full]
                both, values = np.zeros((len(run), 2), np.uint64), np.zeros((len(run), VALUES), np.uint8)
                if len(full):
                    both[full, 0] = np.add.reduceat(flat, at)
                    both[full, 1] = np.add.reduceat(mix(flat), at)
                    for k, factor in enumerate(_FACTORS):
                        values[full, k] = mix(np.minimum.reduceat(flat * factor, at)) & np.uint64(255)
                sizes.append(size)
                prints.append(both)
                signed.append(values)
            prints, signed = np.concatenate(prints).view(np.int64), np.concatenate(signed)
            offsets = np.arange(len(signed) + 1, dtype=np.int32) * VALUES
            keys = pa.Array.from_buffers(pa.binary(), len(signed), [None, pa.py_buffer(offsets), pa.py_buffer(signed.tobytes())])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.concatenate(sizes)), pa.array(prints[:, 0]), pa.array(prints[:, 1]), keys],
                names=["doc_id", "n_shingles", "print1", "print2", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, print1 long, print2 long, signature binary"
    )


def neighbour_links(signed: DataFrame, threshold: float, first: int = 0, last: int = TREES - 1) -> DataFrame:
    """Edges (a, b) between the groups of documents whose signatures look alike, from neighbours in some trees.

    ``signed`` holds doc_id, signature and ``group``, what is known to belong together.
    """
    least = threshold * VALUES - SLACK * np.sqrt(VALUES * threshold * (1 - threshold))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, keys = np.empty(0, np.int32), np.empty(0, np.int64), np.empty((0, VALUES), np.uint8)
        for batch in batches:
            data, at = buffers(batch["key"])
            tree = np.append(tree[-WINDOW:], batch["tree"].to_numpy())
            ids = np.append(ids[-WINDOW:], batch["group"].to_numpy())
            keys = np.concatenate([keys[-WINDOW:], data[at[0] : at[-1]].reshape(-1, VALUES)])
            prefix = np.ascontiguousarray(keys[:, :LEAST_DEPTH]).view(np.uint32).ravel()
            pairs = []
            for step in range(1, min(WINDOW, len(ids) - 1) + 1):
                i = np.flatnonzero((prefix[:-step] == prefix[step:]) & (tree[:-step] == tree[step:]))
                if not len(i):
                    break
                i = i[(keys[i] == keys[i + step]).sum(1) >= least]
                pairs.append(np.stack([i, i + step]))
            if pairs:
                root = roots(len(ids), *np.concatenate(pairs, 1))
                apart = np.flatnonzero(ids != ids[root])
                links = np.unique(np.stack([ids[apart], ids[root[apart]]]), axis=1)
                yield pa.record_batch([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    turned = "concat(substring(signature, {0} * tree + 1), substring(signature, 1, {0} * tree))".format(LEAST_DEPTH)
    trees = signed.select("doc_id", "group", "signature", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("tree")).select(
        "tree", F.expr(turned).alias("key"), "doc_id", "group"
    )
    order = ["tree", "key", "doc_id"]
    return trees.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(scan, "a long, b long")


def candidate_clusters(signed: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` for the documents of ``signed`` (doc_id, signature) that look like another one."""
    begun = connected_components(neighbour_links(signed.withColumn("group", F.col("doc_id")), threshold, last=FIRST_TREES - 1))
    grouped = cut_lineage(
        signed.join(begun, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "signature", F.coalesce("component", "doc_id").alias("group"), F.col("node").isNotNull().alias("joined")
        )
    )
    joined = connected_components(neighbour_links(grouped, threshold, first=FIRST_TREES))
    return (
        grouped.join(joined, F.col("group") == F.col("node"), "left")
        .where("joined OR node IS NOT NULL")
        .select(F.col("doc_id").alias("node"), F.coalesce("component", "group").alias("component"))
    )


def linked_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches over links of at least this Jaccard similarity.

    Sets that are linked already are not compared again, but every pair of sets
    that end apart has been.
    """
    root, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    left, flat = np.arange(len(sets)), codes
    mark = np.zeros(codes.max(initial=0) + 1, bool)
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting = [int(left[0])]
            flat, left = flat[sizes[left[0]] :], left[1:]
            continue
        at = waiting.pop()
        mark[own[at]] = True
        size = sizes[left]
        common = np.add.reduceat(mark[flat], np.cumsum(size) - size, dtype=np.int64)
        mark[own[at]] = False
        near = 100 * common >= percent * (sizes[at] + size - common)
        if near.any():
            root[left[near]] = root[at]
            waiting += left[near].tolist()
            flat, left = flat[np.repeat(~near, size)], left[~near]
    return root


def _settle(members: DataFrame, n_words: int, percent: int) -> DataFrame:
    """For each document ``a``, the least one ``b`` that it reaches within its cluster's part."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = [s for run in runs(table["text"], WHITE_SPACE, lower=True) for s in shingle_sets(run, n_words)]
        ids = table["doc_id"].to_numpy()
        return pa.table({"cluster": table["cluster"], "part": table["part"], "a": ids, "b": ids[linked_within(sets, percent)]})

    return members.groupBy("cluster", "part").applyInArrow(compare, "cluster long, part long, a long, b long")


def with_texts(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Texts of the documents in ``placed`` (doc and more).

    A table of which hashed ids occur, never more than FILTER_BITS / 64 rows, goes
    to all tasks first, so that most other texts aren't shuffled.
    """
    slot = lambda doc: F.pmod(F.xxhash64(doc), F.lit(FILTER_BITS))
    bits = placed.select(slot("doc").alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("slot", slot("doc_id"))
    near = texts.join(F.broadcast(bits), F.floor(F.col("slot") / 64) == F.col("word")).where(
        F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1
    )
    return near.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("doc")).drop("doc")


def _components(docs: DataFrame, signed: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for the documents of ``signed`` that have a similar one."""
    clusters = cut_lineage(candidate_clusters(signed, percent / 100))
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg((F.count("*") > PART).alias("large"))
    placed = clusters.join(sizes, F.col("component") == F.col("cluster")).select("cluster", "large", F.col("node").alias("doc"))
    members = cut_lineage(with_texts(docs, cut_lineage(placed)))
    small = members.where("NOT large").withColumn("part", F.lit(0).cast("long"))
    whole = _settle(small, n_words, percent).select(F.col("a").alias("node"), F.col("b").alias("component"))
    large = members.where("large").drop("large")
    return whole if large.isEmpty() else whole.union(_large_components(large, signed, n_words, percent))


def _large_components(members: DataFrame, signed: DataFrame, n_words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for the linked documents of large clusters."""
    links = cut_lineage(_settle(_dealt(members, signed), n_words, percent).where("a <> b").select("a", "b"))
    found = connected_components(links)
    known = cut_lineage(
        members.select("cluster", F.col("doc_id").alias("doc"))
        .join(found, F.col("doc") == F.col("node"), "left")
        .select("cluster", "doc", F.coalesce("component", "doc").alias("known"))
    )
    apart = known.groupBy(F.col("cluster").alias("_cluster")).agg(F.min("known").alias("least"), F.max("known").alias("most"))
    apart = known.join(apart.where("least < most"), F.col("cluster") == F.col("_cluster"), "left_semi")
    if apart.isEmpty():
        return found
    sets = cut_lineage(_sets(members.select("doc_id", "text"), n_words).join(apart, F.col("doc_id") == F.col("doc")).drop("doc_id"))
    return connected_components(links.union(_similar(sets, _meetings(sets, percent), percent)))


def _dealt(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Members several times over, in parts of documents with some equal signature values."""
    turns = signed.select(F.col("doc_id").alias("doc"), "signature", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("turn"))
    values = F.expr(f"substring(signature, {DEALT_BY} * turn + 1, {DEALT_BY})")
    groups = members.select("cluster", "doc_id").join(turns, F.col("doc_id") == F.col("doc")).select(
        "doc", "turn", F.xxhash64("cluster", "turn", values).alias("group")
    )
    groups = cut_lineage(groups)
    parts = groups.groupBy(F.col("group").alias("cluster")).agg(F.count("*").alias("held")).where("held > 1")
    part = F.pmod(F.xxhash64("doc", "turn"), F.ceil(F.col("held") / PART))
    placed = groups.join(parts, F.col("group") == F.col("cluster")).select("cluster", part.alias("part"), "doc")
    return members.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("doc")).drop("doc")


def _sets(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id and the hashes of its shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for run in runs(batch["text"], WHITE_SPACE, lower=True):
                sets = shingle_sets(run, n_words)
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                hashes = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
                yield pa.record_batch([batch["doc_id"].slice(begin, len(run)), hashes], names=["doc_id", "shingles"])
                begin += len(run)

    return docs.mapInArrow(read, "doc_id long, shingles array<long>")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a cluster's documents, not known to be linked, that may be similar.

    With all shingles in one order, the rarest first, the place of the first one that
    two sets share bounds how many they share.  ``reach`` is the size up to which
    another set can be similar by that bound.
    """
    rows = sets.select("cluster", "doc", "known", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = rows.groupBy(F.col("cluster").alias("_cluster"), F.col("shingle").alias("_shingle")).agg(F.count("*").alias("n"))
    same = (F.col("cluster") == F.col("_cluster")) & (F.col("shingle") == F.col("_shingle"))
    # Shingles of one document alone come first in its order and meet nothing.
    shared = rows.join(held.where("n > 1"), same).groupBy("cluster", "doc", "known", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared")
    )
    rarest = shared.select("*", F.posexplode("shared").alias("place", "rare")).select(
        "cluster",
        F.col("rare.shingle").alias("shingle"),
        "doc",
        "known",
        "size",
        F.expr(f"({100 + percent} * (size(shared) - place)) div {percent} - size").alias("reach"),
    )
    rarest = cut_lineage(rarest.where(F.col("reach") * 100 >= F.col("size") * percent))
    # Documents of the component that holds most of a shingle's are linked: only the others have to meet all.
    counts = rarest.groupBy("cluster", "shingle", "known").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    counts = counts.groupBy(F.col("cluster").alias("_cluster"), F.col("shingle").alias("_shingle")).agg(
        F.max_by("known", F.struct("n", "known")).alias("main"),
        F.ceil(F.sum("n") / BLOCK).alias("all_blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("other_blocks"),
        F.min("least").alias("least"),
    )
    meeting = rarest.join(counts.where("other_blocks > 0"), same).where("reach >= least")
    block = lambda blocks: F.pmod(F.xxhash64("doc"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    on = ["cluster", "shingle", "block", "other_block"]
    columns = ["cluster", "shingle", "doc", "known", "size", "reach"]
    hosts = meeting.select(*columns, block("all_blocks").alias("block"), every("other_blocks").alias("other_block"))
    guests = meeting.where("known <> main").select(
        *columns, every("all_blocks").alias("block"), block("other_blocks").alias("other_block")
    )
    pairs = hosts.alias("x").join(guests.alias("y"), on).where("x.known <> y.known AND x.size <= y.reach AND y.size <= x.reach")
    return pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def _similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have the least similarity or more."""
    one, other = (sets.select(F.col("doc").alias(f"_{x}"), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = pairs.join(one, F.col("a") == F.col("_a")).join(other, F.col("b") == F.col("_b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    least = percent * (F.size("a_set") + F.size("b_set"))
    return both.where((100 + percent) * common >= least).select("a", "b")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the least document reached over links, for every document.

    ``percent`` is the least Jaccard similarity of linked documents, in percent.
    """
    signed = cut_lineage(signatures(docs, n_words))
    same = ["n_shingles", "print1", "print2"]
    classes = cut_lineage(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    )
    components = _components(docs, classes.select("doc_id", "signature"), n_words, percent)
    settled = classes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        *(F.col(c).alias(f"_{c}") for c in same), F.coalesce("component", "doc_id").alias("component_id")
    )
    alike = [F.col(c) == F.col(f"_{c}") for c in same]
    return signed.join(settled, alike, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the least id."""
    dropped = near_duplicates(docs, n_words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table, on shingles of two words."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), n_words=2)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
