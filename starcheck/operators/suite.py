"""Run a suite of rules over several tables into quality-log rows.

All rules of all tables form one logical plan: no counter returns to Python
along the way, and the log rows of a run are written by one job, so a run's
rows land together or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcheck.functions.columns import as_timestamp
from starcheck.operators.rules import COUNTERS, count_rules, flag_rules, verdict
from starcheck.sources.schemas import QUALITY_LOG_COMMENTS


@dataclass(frozen=True)
class TableChecks:
    """The rules for one table, logged under ``label``."""

    label: str
    table: str
    rules: tuple


def counter_frame(tables: dict[str, DataFrame], suite) -> DataFrame:
    """One row per table label with every counter, 0 where no rule feeds it."""
    long = reduce(
        DataFrame.unionByName,
        [count_rules(tables[tc.table], tc.rules, tables).withColumn("table_name", F.lit(tc.label)) for tc in suite],
    )
    return long.groupBy("table_name").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("counter") == c, F.col("value"))), F.lit(0)).cast("bigint").alias(c)
            for c in COUNTERS
        ]
    )


def run_checks(tables: dict[str, DataFrame], suite, run_ts) -> DataFrame:
    """Quality-log rows: one per table, all stamped with the run's start time."""
    counters = counter_frame(tables, suite)
    out = counters.select(
        F.lit(str(as_timestamp(run_ts))).cast("timestamp").alias("check_timestamp"),
        "table_name",
        *COUNTERS,
        verdict(COUNTERS).alias("overall_result"),
    )
    for name, comment in QUALITY_LOG_COMMENTS.items():
        out = out.withMetadata(name, {"comment": comment})
    return out


def write_log(log: DataFrame, path: str, mode: str = "append") -> None:
    """Append a run's rows to the quality log, or replace the log, in one write job."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    log.coalesce(1).write.mode(mode).parquet(path)


def quarantine(tables: dict[str, DataFrame], checks: TableChecks) -> DataFrame:
    """Every row of the checked table with ``failed_rules``, the names of the rules it breaks."""
    return flag_rules(tables[checks.table], checks.rules, tables)
