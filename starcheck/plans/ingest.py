"""Land the raw extracts as typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcheck.plans.model import work_root
from starcheck.session import new_run_id
from starcheck.sources.schemas import RAW_TABLES
from starcheck.sources.sinks import Warehouse
from starcheck.sources.staging import read_all


def staging_ingest(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", work_dir: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Read the seven extracts under their declared schemas and land them unchanged.

    Every schema is checked before anything is written, so drift fails the run
    and lands nothing.  Tables are written to new version folders and
    published together: a rerun replaces the staging set, never appends to it.
    Returns one row per table with the rows landed, read back from the files.
    """
    tables = read_all(spark, source_dir, list(RAW_TABLES), fmt)
    wh = Warehouse(spark, f"{work_root(spark, work_dir)}/staging")
    run_id = run_id or new_run_id()
    written = {name: wh.write(df, name, run_id) for name, df in tables.items()}
    wh.publish(run_id, written)
    rows = [(name, int(written[name][1])) for name in RAW_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


def read_landed(spark: SparkSession, work_dir: str | None = None) -> dict[str, DataFrame]:
    """The latest landed staging tables."""
    wh = Warehouse(spark, f"{work_root(spark, work_dir)}/staging")
    return {name: wh.read(name) for name in RAW_TABLES}
