"""Profiling: column catalog, NULL counts, exact and estimated distinct counts.

Each profiled table is scanned once, however many columns it has: all
per-column measures of a table go into one aggregate and are reshaped to a
row per column afterwards.  The catalog itself comes from the schema and reads
no data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = "table_name STRING, column_name STRING, data_type STRING, is_nullable STRING"


def _q(c: str):
    return F.col(f"`{c}`")


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: type name in lower case and 'YES'/'NO' nullability, as the schema declares."""
    rows = [
        (name, f.name, f.dataType.simpleString().lower(), "YES" if f.nullable else "NO")
        for name, df in tables.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def _per_column(tables: dict[str, DataFrame], measures) -> DataFrame:
    """Apply ``measures(df, column) -> {name: Column}`` to every column, one aggregate per table."""
    parts = []
    for name, df in tables.items():
        aggs, cols = [], []
        for i, f in enumerate(df.schema.fields):
            m = measures(df, f)
            cols.append((f.name, list(m)))
            aggs.extend(c.alias(f"c{i}_{k}") for k, c in m.items())
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        structs = [
            F.struct(F.lit(cname).alias("column_name"), *[F.col(f"c{i}_{k}").alias(k) for k in keys])
            for i, (cname, keys) in enumerate(cols)
        ]
        parts.append(
            agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(F.array(*structs)))
        )
    return reduce(DataFrame.unionByName, parts)


def profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Type, nullability, NULL count and row count per column, sorted by table and column."""
    counts = _per_column(tables, lambda df, f: {"null_count": F.count_if(_q(f.name).isNull())})
    catalog = column_catalog(spark, tables)
    return (
        F.broadcast(catalog)
        .join(counts, ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            "data_type",
            "is_nullable",
            F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        .orderBy("table_name", "column_name")
    )


def required_columns(spark: SparkSession, tables: dict[str, DataFrame], names) -> DataFrame:
    """Catalog rows whose column name is one of ``names``, matched exactly; reports presence, not absence."""
    return column_catalog(spark, tables).where(F.col("column_name").isin(list(names)))


def missing_columns(spark: SparkSession, sources: dict[str, list[DataFrame]], needs: dict[str, list[str]]) -> DataFrame:
    """Required fields each logical source lacks; a source may span several tables."""
    rows = []
    for source, fields in needs.items():
        present = {f.name for df in sources.get(source, []) for f in df.schema.fields}
        rows.extend((source, c) for c in fields if c not in present)
    return spark.createDataFrame(rows, "source STRING, column_name STRING")


def column_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact non-NULL count, distinct count and longest text per column."""

    def measures(df, f):
        c = _q(f.name)
        longest = F.max(F.char_length(c)) if isinstance(f.dataType, T.StringType) else F.lit(None)
        return {
            "non_null_count": F.count(c),
            "distinct_count": F.count_distinct(c),
            "max_length": longest.cast("int"),
        }

    stats = _per_column(tables, measures)
    return stats.select(
        "table_name",
        "column_name",
        F.col("non_null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        "max_length",
    )


def approx_distinct(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column, with HyperLogLog++.

    Each table is read once and laid out long, one row per (column, value
    hash), so every column gets one sketch in its own group.  Keeping many
    precise sketches side by side in one aggregation row is far slower.
    Values are hashed to 64 bits first, so columns of any type share one sketch
    type; hash collisions are negligible next to the sketch's own error.
    """
    parts = []
    for name, df in tables.items():
        cells = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.when(_q(f.name).isNotNull(), F.xxhash64(_q(f.name))).alias("h"),
                    )
                    for f in df.schema.fields
                ]
            )
        ).alias("cell")
        parts.append(
            df.select(F.lit(name).alias("table_name"), cells)
            .select("table_name", "cell.*")
            .groupBy("table_name", "column_name")
            .agg(F.approx_count_distinct("h", rsd).cast("double").alias("approx_distinct"))
        )
    estimates = reduce(DataFrame.unionByName, parts)
    # An empty table has no cells, but its columns are still listed.
    names = [(name, f.name) for name, df in tables.items() for f in df.schema.fields]
    columns = estimates.sparkSession.createDataFrame(names, "table_name STRING, column_name STRING")
    return columns.join(estimates, ["table_name", "column_name"], "left").fillna(0.0, ["approx_distinct"])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table."""
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")) for n, df in tables.items()],
    )


def null_counts(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """NULL count and row count of chosen columns, one aggregate per table."""
    parts = []
    for name, df in tables.items():
        cols = columns[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_q(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)]
        parts.append(
            agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("total_count"), F.inline(F.array(*structs))).select(
                "table_name",
                "column_name",
                F.col("null_count").cast("bigint"),
                F.col("total_count").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
