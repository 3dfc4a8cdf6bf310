"""From raw documents to encoded training data, one stage after another.

Each stage takes (spark, docs, source_dir) and returns a DataFrame.  ``run`` writes
a stage's result as Parquet in the cluster's shared folder and reads it again for
the next one, so a lost executor never costs more than the stage at hand.  All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcheck.llm import line_dedup, mixing, near_dedup, pieces, toxicity
from starcheck.session import new_run_id, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a tagger trained on the labels table doesn't find toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources get their target weights."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of each document of the mix."""
    return pieces.encoded_and_decoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus/{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, source_dir)
