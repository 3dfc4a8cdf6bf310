"""The star under table names, so that SQL and other tools can address it.

Six catalog views, in the schemas SALES_DIM and SALES_FACT, read the folders of all builds
and keep the rows of one: the last in a small log of published builds.  A new build is
published by appending to that log one file that names the build of all six tables, so
every reader finds one complete build.  Dynamic partition pruning leaves the folders of
other builds unread.
"""

from __future__ import annotations

import functools
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.plans.model import AS_OF
from starcheck.plans.warehouse import build_star, on_star
from starcheck.sources.schemas import SPEC_BY_NAME, TableSpec
from starcheck.sources.sinks import Warehouse

SCHEMAS = {
    "SALES_DIM": ("Type-2 dimensions for the Sales DW", ("dim_country", "dim_product", "dim_customer", "dim_ship_status")),
    "SALES_FACT": ("Facts & bridge tables for the Sales DW", ("fact_sales", "bridge_order_product")),
}
NAMED = tuple((schema, table) for schema, (_, tables) in SCHEMAS.items() for table in tables)
LOG_SCHEMA = "table_name STRING, live_build STRING, published_ns BIGINT"


def _template(wh: Warehouse, spec: TableSpec) -> None:
    """An empty build, which gives the table's folder its columns even when no build has rows."""
    month = "".join(f"/{name}=__HIVE_DEFAULT_PARTITION__" for name, _ in spec.partition_columns())
    path = wh.version_path(spec.name, "none") + month
    if not wh.exists(f"{path}/_SUCCESS"):
        wh.spark.createDataFrame([], spec.struct()).write.mode("overwrite").parquet(path)


def publish_names(wh: Warehouse, written: dict[str, tuple[str, int]]) -> None:
    """Let the six names give the builds in ``written``; publishing the same ones again changes nothing."""
    spark, log = wh.spark, f"{wh.root}/_names"
    builds = {table: written[table][0].rsplit("build=", 1)[1] for _, table in NAMED}
    last = {}
    if wh.exists(log):
        newest = F.max_by("live_build", "published_ns").alias("live_build")
        last = {r.table_name: r.live_build for r in spark.read.parquet(log).groupBy("table_name").agg(newest).collect()}
    for _, table in NAMED:
        _template(wh, SPEC_BY_NAME[table])
    if builds != last:
        now = time.time_ns()
        rows = [(table, build, now) for table, build in builds.items()]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    for schema, (description, tables) in SCHEMAS.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT '{description}'")
        for table in tables:
            spec = SPEC_BY_NAME[table]
            columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in spec.struct().fields)
            spark.sql(f"""CREATE OR REPLACE VIEW {schema}.{table.upper()} COMMENT '{spec.comment}' AS
                SELECT {columns} FROM parquet.`{wh.root}/{table}`
                JOIN (SELECT max_by(live_build, published_ns) AS live_build FROM parquet.`{log}` WHERE table_name = '{table}')
                ON build = live_build""")


def named_columns(spark: SparkSession) -> DataFrame:
    """Every column behind the names, with the table's rows and the column's NULLs, one scan a table."""
    parts = []
    for schema, table in NAMED:
        rows = spark.table(f"{schema}.{table}")
        counts = rows.agg(F.count("*").alias("row_count"), *(F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns))
        each = [
            F.struct(F.lit(c).alias("column_name"), F.lit(k).cast("bigint").alias("position"), "row_count", F.col(c).alias("null_count"))
            for k, c in enumerate(rows.columns, 1)
        ]
        parts.append(
            counts.select(F.inline(F.array(*each))).select(
                F.lit(schema).alias("schema_name"), F.lit(table.upper()).alias("table_name"), "*"
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)


def warehouse_publish(spark: SparkSession, source_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """Publish the star of these extracts under its table names and list what the names hold."""
    wh, _, written = build_star(spark, source_dir, as_of, work_dir=work_dir)
    publish_names(wh, written)
    return named_columns(spark)


COLUMNS_SQL = on_star(
    " UNION ALL ".join(
        f"SELECT '{schema}' AS schema_name, '{table.upper()}' AS table_name, '{field.name}' AS column_name, "
        f"CAST({k} AS BIGINT) AS position, count(*) AS row_count, count(*) FILTER (WHERE {field.name} IS NULL) AS null_count FROM {table}"
        for schema, table in NAMED
        for k, field in enumerate(SPEC_BY_NAME[table].struct().fields, 1)
    )
)
