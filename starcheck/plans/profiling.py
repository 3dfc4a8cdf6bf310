"""Profiling jobs over the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.operators import profile as prof
from starcheck.plans.warehouse import REQUIRED_FIELDS
from starcheck.session import cut_lineage
from starcheck.sources.schemas import RAW_TABLES, raw_schema
from starcheck.sources.staging import read_all, table_path

PROFILED = ("stg_customer", "stg_order", "stg_shipping")
STAGING = ("stg_customer", "stg_order", "stg_order_line", "stg_shipping")

# Which required fields each logical source needs, and the tables it spans.
SOURCE_TABLES = {
    "Customer": ("stg_customer",),
    "Order": ("stg_order", "stg_order_line"),
    "Shipping": ("stg_shipping",),
}
SOURCE_NEEDS = {
    "Customer": ["Date_of_Birth", "Country_ISO"],
    "Order": ["Order_Date", "Product_ID", "Quantity"],
    "Shipping": ["Order_ID", "Shipping_Date", "Status_Update_Date"],
}


def _as_found(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The staging extracts with the columns they really have, so that a missing one can be reported."""
    return {t: spark.read.parquet(table_path(source_dir, t)) for t in STAGING}


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, nullability, NULL count and row count of every column of the three extracts."""
    return prof.profile(spark, read_all(spark, source_dir, list(PROFILED)))


def staging_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging columns whose name is one of the eight fields the warehouse needs."""
    return prof.required_columns(spark, _as_found(spark, source_dir), REQUIRED_FIELDS)


def schema_missing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required fields each logical source lacks."""
    t = _as_found(spark, source_dir)
    sources = {s: [t[n] for n in names] for s, names in SOURCE_TABLES.items()}
    return prof.missing_columns(spark, sources, SOURCE_NEEDS)


def profile_column_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact non-NULL count, distinct count and longest text of every staging column."""
    return prof.column_stats(read_all(spark, source_dir, list(STAGING)))


def approx_profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every staging column, one pass per table."""
    return prof.approx_distinct(read_all(spark, source_dir, list(STAGING)))


# -- reference SQL (DuckDB), used by the tests to check the jobs above ----------
def _declared(table: str):
    from starcheck.sources.schemas import raw_schema

    return [(f.name, f.dataType) for f in raw_schema(table).fields]


PROFILE_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{dt.simpleString()}' AS data_type, 'YES' AS is_nullable, "
        f'CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM {t}'
        for t in PROFILED
        for c, dt in _declared(t)
    )
    + ") ORDER BY table_name, column_name"
)

SCHEMA_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{dt.simpleString()}' AS data_type, 'YES' AS is_nullable"
    for t in STAGING
    for c, dt in _declared(t)
    if c in REQUIRED_FIELDS
)

MISSING_COLUMNS_SQL = "SELECT need.source, need.column_name FROM (VALUES " + ", ".join(
    f"('{src}', '{tbl}', '{col}')" for src, cols in SOURCE_NEEDS.items() for tbl in SOURCE_TABLES[src] for col in cols
) + """) AS need(source, table_name, column_name)
GROUP BY need.source, need.column_name
HAVING count(*) FILTER (WHERE EXISTS (SELECT 1 FROM information_schema.columns ic
                                      WHERE ic.table_name = need.table_name AND ic.column_name = need.column_name)) = 0"""

COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(\"{c}\") AS BIGINT) AS non_null_count, "
    f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_count, "
    + (f'CAST(max(length("{c}")) AS INTEGER)' if dt.simpleString() == "string" else "CAST(NULL AS INTEGER)")
    + f" AS max_length FROM {t}"
    for t in STAGING
    for c, dt in _declared(t)
)


# -- parts of the profile, each on its own ------------------------------------------
# The columns the extract profile measures NULLs in: the required and key
# columns of the three base extracts.
MEASURED_COLUMNS = {
    "stg_customer": ("Customer_ID", "First", "Last", "Age", "Country"),
    "stg_order": ("Order_ID", "Item", "Amount", "Customer_ID"),
    "stg_shipping": ("Shipping_ID", "Status", "Customer_ID"),
}


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The column catalog of the three extracts, from their schemas; reads no data."""
    return prof.column_catalog(spark, read_all(spark, source_dir, list(PROFILED)))


def profile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per extract, repeats included."""
    t = read_all(spark, source_dir, list(PROFILED))
    return prof.row_counts(t)


def profile_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs and rows for the measured columns of each extract, one aggregate per table."""
    t = read_all(spark, source_dir, list(PROFILED))
    return prof.null_counts(t, MEASURED_COLUMNS)


CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{dt.simpleString()}' AS data_type, 'YES' AS is_nullable"
    for t in PROFILED
    for c, dt in _declared(t)
)
ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in PROFILED
)
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS total_count FROM {t}"
    for t, cols in MEASURED_COLUMNS.items()
    for c in cols
)


# -- columns that can link tables ----------------------------------------------------
LINKABLE = (*RAW_TABLES, "stg_shipping_history")


def value_counts(table: str, df: DataFrame) -> DataFrame:
    """How many rows hold each value of each column; values as text, with their type."""
    cells = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.col(f"`{f.name}`").cast("string").alias("value"))
        for f in df.schema.fields
    ]
    long = df.select(F.inline(F.array(*cells))).where("value IS NOT NULL")
    return long.groupBy("type", "value", "column").agg(F.count("*").alias("n")).withColumn("table", F.lit(table))


def join_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of columns of different tables that share values, and how far they do.

    Tables are never joined: each value lists the columns that hold it, at most one entry
    a column, and these short lists give the pairs.
    """
    counts = cut_lineage(reduce(DataFrame.unionByName, (value_counts(name, df) for name, df in tables.items())))
    totals = counts.groupBy("table", "column").agg(
        F.sum("n").alias("rows"), F.count("*").alias("values"), F.count_if(F.col("n") > 1).alias("repeated")
    )
    holders = counts.groupBy("type", "value").agg(F.collect_list(F.struct("table", "column", "n")).alias("held")).where("size(held) > 1")
    pairs = (
        holders.select("held", F.explode("held").alias("child"))
        .select("child", F.explode("held").alias("parent"))
        .where("child.table <> parent.table")
        .groupBy(*(F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("child", "parent") for part in ("table", "column")))
        .agg(F.sum("child.n").alias("matched_rows"), F.count("*").alias("matched_values"))
    )
    total_of = lambda side: totals.select(*(F.col(c).alias(f"{side}_{c}") for c in totals.columns))
    return (
        pairs.join(total_of("child"), ["child_table", "child_column"])
        .join(total_of("parent"), ["parent_table", "parent_column"])
        .select(
            "child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows", "child_values",
            "matched_values", "parent_values", F.col("parent_repeated").alias("parent_repeated_values"),
        )
    )


def profile_join_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the raw tables can link them, judged by the values they share."""
    return join_columns(read_all(spark, source_dir, LINKABLE))


JOIN_COLUMNS_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS t, '{f.name}' AS c, '{f.dataType.simpleString()}' AS kind, \"{f.name}\"::VARCHAR AS v FROM {t}"
        for t in LINKABLE
        for f in raw_schema(t).fields
    )
    + """), held AS (SELECT t, c, kind, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
totals AS (SELECT t, c, sum(n)::BIGINT AS n_rows, count(*) AS n_values, count(*) FILTER (WHERE n > 1) AS repeated FROM held GROUP BY 1, 2),
pairs AS (SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, sum(a.n)::BIGINT AS matched_rows, count(*) AS matched_values
    FROM held a JOIN held b ON a.kind = b.kind AND a.v = b.v AND a.t <> b.t GROUP BY ALL)
SELECT child_table, child_column, parent_table, parent_column, x.n_rows AS child_rows, matched_rows,
    x.n_values AS child_values, matched_values, y.n_values AS parent_values, y.repeated AS parent_repeated_values
FROM pairs JOIN totals x ON x.t = child_table AND x.c = child_column JOIN totals y ON y.t = parent_table AND y.c = parent_column"""
)
