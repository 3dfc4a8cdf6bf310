"""Streams: any split into micro-batches and any restart give the batch result."""

import os

from pyspark.sql import functions as F

from starcheck import streaming
from starcheck.plans import quality
from starcheck.sources.staging import read_raw
from tests.compare import diff, spark_rows
from tests.conftest import data_dir


def _land(spark, source, table, folder, parts=6, seed=7):
    """Write a table as several files in a shuffled order, for a stream to pick up one by one."""
    df = read_raw(spark, source, table).withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def _same(a, b):
    message = diff(spark_rows(a), spark_rows(b))
    assert not message, message


def test_order_counters_match_the_batch_run_and_survive_restart(spark, tmp_path):
    source = data_dir("odd")
    landing = _land(spark, source, "stg_order", str(tmp_path / "landing"))
    state = str(tmp_path / "state")
    out = streaming.order_quality_stream(spark, source, source_path=landing, state_dir=state, max_files_per_trigger=1)
    batch = quality.quality_log_rows(spark, source).where(F.col("table_name") == "Order").drop("check_timestamp")
    _same(out, batch)
    again = streaming.order_quality_stream(spark, source, source_path=landing, state_dir=state, max_files_per_trigger=1)
    _same(again, batch)


def test_daily_sales_stream_counts_repeats_once(spark, tmp_path):
    source = data_dir("odd")
    landing = _land(spark, source, "stg_order", str(tmp_path / "landing"), parts=4)
    out = streaming.daily_sales_by_country_stream(
        spark, source, source_path=landing, state_dir=str(tmp_path / "state"), max_files_per_trigger=1
    )
    from starcheck.operators.star import customer_country

    orders = read_raw(spark, source, "stg_order").where(F.col("Order_ID").isNotNull() & F.col("Order_Date").isNotNull())
    expected = (
        orders.distinct()
        .join(customer_country(read_raw(spark, source, "stg_customer")), "Customer_ID", "left")
        .groupBy(F.to_date("Order_Date").alias("order_day"), "Country_ISO")
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"), F.sum("Amount").alias("amount"))
    )
    _same(out, expected)


def test_daily_sales_without_valid_orders_are_empty(spark, tmp_path):
    source, landing = data_dir("odd"), str(tmp_path / "landing")
    read_raw(spark, source, "stg_order").withColumn("Order_ID", F.lit(None).cast("long")).write.parquet(landing)
    out = streaming.daily_sales_by_country_stream(spark, source, source_path=landing, state_dir=str(tmp_path / "state"))
    assert out.columns == ["order_day", "Country_ISO", "order_rows", "amount"] and out.count() == 0
