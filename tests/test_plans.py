"""Physical plans: scans shared, filters pushed, no Python UDFs, no nested-loop joins."""

import re

from pyspark.sql import functions as F

from starcheck.operators import profile as prof
from starcheck.operators.scd2 import ship_status_dimension
from starcheck.operators.suite import run_checks
from starcheck.plans import profiling
from starcheck.plans.model import RUN_TS, sales_suite
from starcheck.session import stored
from starcheck.sources.staging import read_all, read_raw
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan(df)))


def test_profile_scans_each_table_once(spark):
    df = profiling.staging_profile(spark, data_dir("sf0.001"))
    for t in ("stg_customer", "stg_order", "stg_shipping"):
        assert scans(df, t) == 1, plan(df)


def test_approx_profile_scans_each_table_once(spark):
    tables = read_all(spark, data_dir("sf0.001"), ["stg_customer", "stg_order", "stg_order_line", "stg_shipping"])
    df = prof.approx_distinct(tables)
    for t in tables:
        assert scans(df, t) == 1


def test_quality_run_stays_in_the_jvm(spark):
    tables = read_all(spark, data_dir("sf0.001"), ["stg_customer", "stg_order", "stg_shipping"])
    text = plan(run_checks(tables, sales_suite(RUN_TS), RUN_TS))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_row_rules_share_one_scan_per_table(spark):
    tables = read_all(spark, data_dir("sf0.001"), ["stg_customer"])
    df = run_checks(tables, sales_suite(RUN_TS)[:1], RUN_TS)
    assert scans(df, "stg_customer") == 1


def test_filters_reach_the_scan(spark):
    df = read_all(spark, data_dir("sf0.001"), ["stg_order"])["stg_order"].where(F.col("Amount") <= 0).select("Order_ID")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(Amount), LessThanOrEqual(Amount" in text
    assert "ReadSchema: struct<Order_ID:bigint,Amount:decimal(38,9)>" in text


def test_an_orders_shipments_are_shuffled_once(spark):
    history = ship_status_dimension(read_raw(spark, data_dir("odd"), "stg_shipping"))
    assert plan(history).count("Exchange hashpartitioning") == 1


def test_a_stored_table_is_broadcast_by_its_known_size(spark):
    few = stored(spark.range(100000).where("id % 1000 = 0"))
    assert few.count() == 100
    assert "BroadcastExchange" in plan(spark.range(10**9).join(few, "id", "left_semi"))
