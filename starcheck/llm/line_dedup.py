"""Drop lines that an earlier document already holds, via per-document keep bitmaps.

Lines travel as a 16-byte hash, a document id and a position, never as text.
They are range-partitioned by hash, document and position and sorted that way,
so each partition streams the first occurrence of every hash it holds; one row
per hash and partition then settles the first document over all partitions.  A
line that stands in a third of all documents is spread over many ranges.  The
result per document is a sparse bitmap of dropped lines, one 64-bit word for
every 64 lines with a drop among them.

A null or empty text is one empty line and is never dropped.  Repeated document
ids are told apart by nothing, so ids must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.session import cut_lineage

MARGIN = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: str) -> F.Column:
    """The lines of a text, split at newline alone."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_key(line: F.Column) -> F.Column:
    """A line without surrounding white space, its ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(MARGIN))
    plain = F.octet_length(bare) == F.char_length(bare)
    # lower() would also fold accented letters, and translate() is slower
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """doc_id and ``dropped``, a sparse bitmap, for documents that lose lines.

    A line is dropped when its key has at least ``min_chars`` characters and a
    document with a smaller id holds the key as well.
    """
    keyed = (
        docs.select("doc_id", F.posexplode(lines_of("text")).alias("pos", "line"))
        .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.unhex(F.md5(F.col("key").cast("binary"))).alias("hash"), "doc_id", "pos")
    )
    order = ["hash", "doc_id", "pos"]
    keyed = cut_lineage(keyed)  # texts are split and hashed once; choosing the ranges reads the hashes again
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    # Stored, so that the join below can split the rows of a very common line.
    firsts = cut_lineage(
        ranges.groupBy("hash")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .select(F.col("hash").alias("_hash"), "first_doc")
    )
    repeats = keyed.join(firsts, F.col("hash") == F.col("_hash")).where("doc_id > first_doc")
    words = repeats.groupBy("doc_id", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Documents with their lines and keep bitmap.

    Adds ``lines`` and ``bitmap`` to the columns of ``docs``.  The bitmap is an
    array of 64-bit words in which a set bit marks a line to drop; it is null for
    a document that keeps every line.
    """
    dropped = dropped_lines(docs, min_chars)
    filled = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("dropped"))),
        lambda word: F.coalesce(F.try_element_at(F.col("dropped"), word), F.lit(0).cast("long")),
    )
    bitmaps = dropped.select(F.col("doc_id").alias("_doc"), filled.alias("bitmap"))
    return docs.join(bitmaps, F.col("doc_id") == F.col("_doc"), "left").drop("_doc").withColumn("lines", lines_of("text"))


def kept_text() -> F.Column:
    """The lines that the bitmap keeps, joined again."""
    drop = lambda pos: F.coalesce(
        F.get(F.col("bitmap"), F.floor(pos / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), pos % 64)),
        F.lit(0).cast("long"),
    )
    some = F.filter("lines", lambda line, pos: drop(pos) == 0)
    return F.when(F.col("bitmap").isNull(), F.coalesce(F.col("text"), F.lit(""))).otherwise(F.array_join(some, "\n"))


def dropped_count() -> F.Column:
    """Number of lines that the bitmap drops."""
    return F.coalesce(F.aggregate("bitmap", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word)), F.lit(0).cast("long"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and, where there is one, ``n_chars`` renewed."""
    # Other columns travel in a struct, whatever their names.
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    kept = keep_bitmaps(packed, min_chars).select("doc_id", kept_text().alias("text"), "rest")
    if "n_chars" in rest:
        n_chars = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return kept.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns))


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and after the removal of repeated ones, and a digest of what stays, per document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return keep_bitmaps(docs).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        dropped_count().alias("n_dropped"),
        F.sha2(kept_text().cast("binary"), 256).alias("kept_sha256"),
        "bitmap",
    )
