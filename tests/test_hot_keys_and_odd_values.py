"""A dominant customer's orders are split over tasks; odd codes, fractions and empty tables have defined results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starcheck.functions.columns import country_code
from starcheck.operators import profile, star
from starcheck.sources.schemas import raw_schema
from starcheck.sources.staging import read_staging

SPLIT_SOON = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_orders_of_a_dominant_customer_are_split(spark):
    before = {key: spark.conf.get(key, None) for key in SPLIT_SOON}
    for key, value in SPLIT_SOON.items():
        spark.conf.set(key, value)
    try:
        # Made-up orders: two in three belong to customer 1.
        orders = spark.range(0, 60000, 1, 8).select(
            F.col("id").alias("Order_ID"),
            F.sha2(F.col("id").cast("string"), 256).alias("Item"),
            F.lit(1).cast("decimal(38,9)").alias("Amount"),
            F.when(F.col("id") % 3 < 2, 1).otherwise(F.col("id") % 500 + 2).cast("long").alias("Customer_ID"),
            F.lit(dt.datetime(2024, 5, 1)).cast("timestamp_ntz").alias("Order_Date"),
        )
        versions = spark.range(1, 502).selectExpr(
            "id AS Customer_ID", "id * 10 AS Customer_SK", "DATE'2020-01-01' AS Effective_From", "CAST(NULL AS DATE) AS Effective_To"
        )
        customers = versions.select("Customer_ID", F.lit("xa").alias("Country_ISO"))
        status = spark.createDataFrame([], "Order_ID long, ShipStatus_SK long, Effective_From date, Effective_To date, Is_Current boolean")
        resolved = star.resolve_orders(orders, versions, customers, status)
        rows = resolved.collect()
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
    assert len(rows) == 60000
    assert all(r.reason is None and r.Customer_SK == r.Customer_ID * 10 and r.Country_ISO == "XA" for r in rows)


def test_white_space_around_a_country_code_is_dropped(spark):
    rows = spark.createDataFrame([("\tXA ",), ("xa\n",), (" \t",), (None,)], "c string").select(country_code("c")).collect()
    assert [r[0] for r in rows] == ["XA", "XA", None, None]


def test_a_fraction_where_a_whole_number_is_declared_fails(spark, tmp_path):
    schema = raw_schema("stg_order_line")
    whole = spark.sql("SELECT 1.0BD AS Order_ID, 2L AS Product_ID, 3L AS Quantity")
    whole.write.parquet(f"{tmp_path}/whole")
    whole.withColumn("Order_ID", F.lit("1.7").cast("decimal(2,1)")).write.parquet(f"{tmp_path}/fraction")
    assert read_staging(spark, f"{tmp_path}/whole", schema).first().Order_ID == 1
    with pytest.raises(Exception, match="whole number"):
        read_staging(spark, f"{tmp_path}/fraction", schema).collect()


def test_columns_of_an_empty_table_have_no_distinct_values(spark):
    tables = {"some": spark.range(3), "none": spark.range(0).selectExpr("id AS a", "id AS b")}
    rows = {(r.table_name, r.column_name): r.approx_distinct for r in profile.approx_distinct(tables).collect()}
    assert rows == {("some", "id"): 3, ("none", "a"): 0, ("none", "b"): 0}
