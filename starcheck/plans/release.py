"""Release the rows of the three extracts that together pass the quality run.

Customers are judged first, orders against the released customers, and shipments against
both, so no released row depends on one that was set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.operators.rules import flag_rules
from starcheck.operators.suite import run_checks
from starcheck.plans.model import RUN_TS, sales_suite, work_root
from starcheck.plans.quality import EXTRACT_LABELS, logged
from starcheck.session import new_run_id
from starcheck.sources.schemas import RAW_SCHEMAS
from starcheck.sources.sinks import Warehouse
from starcheck.sources.staging import read_all

KEYS = ("Customer_ID", "Order_ID", "Shipping_ID")


def staging_release(spark: SparkSession, source_dir: str, run_ts=RUN_TS, work_dir: str | None = None) -> DataFrame:
    """Write released rows and rows set aside, with the rules they break; log a quality run on the released ones.

    Exact repeats become one row; of rows that share a key but differ, none is released.
    """
    tables = read_all(spark, source_dir, list(EXTRACT_LABELS.values()))
    root, run_id = work_root(spark, work_dir), new_run_id()
    wh, written = Warehouse(spark, f"{root}/release"), {}
    for checks in sales_suite(run_ts):
        name = checks.table
        flagged = flag_rules(tables[name].distinct(), checks.rules, tables).withColumn("released", F.size("failed_rules") == 0)
        path, _ = wh.write(flagged, name, run_id, partition_by=("released",))
        kept = spark.read.schema(flagged.schema).parquet(path)
        tables[name] = kept.where("released").select(*RAW_SCHEMAS[name].names)
        written |= {f"{name}_released": (f"{path}/released=true", -1), f"{name}_set_aside": (f"{path}/released=false", -1)}
    logged(run_checks(tables, sales_suite(run_ts), run_ts), f"{root}/release_log", run_id)
    wh.publish(run_id, written)
    named = [tables[table].withColumn("table_name", F.lit(label)) for label, table in EXTRACT_LABELS.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return rows.select("table_name", *KEYS, *(c for c in rows.columns if c not in ("table_name", *KEYS)))


RELEASE_SQL = """
WITH customers AS (SELECT DISTINCT * FROM stg_customer), orders AS (SELECT DISTINCT * FROM stg_order),
shipments AS (SELECT DISTINCT * FROM stg_shipping),
good_customers AS (SELECT * FROM customers WHERE First IS NOT NULL AND Last IS NOT NULL AND Age BETWEEN 0 AND 120
    AND Customer_ID IN (SELECT Customer_ID FROM customers GROUP BY 1 HAVING count(*) = 1)),
good_orders AS (SELECT * FROM orders WHERE Amount > 0 AND Customer_ID IN (SELECT Customer_ID FROM good_customers)
    AND Order_ID IN (SELECT Order_ID FROM orders GROUP BY 1 HAVING count(*) = 1)),
good_shipments AS (SELECT * FROM shipments WHERE Status IN ('Pending', 'Delivered')
    AND Customer_ID IN (SELECT Customer_ID FROM good_orders)
    AND Shipping_ID IN (SELECT Shipping_ID FROM shipments GROUP BY 1 HAVING count(*) = 1)),
released AS (SELECT 'Customer' AS table_name, * FROM good_customers UNION ALL BY NAME SELECT 'Order' AS table_name, * FROM good_orders
    UNION ALL BY NAME SELECT 'Shipping' AS table_name, * FROM good_shipments)
SELECT table_name, Customer_ID, Order_ID, Shipping_ID, First, Last, Age, Country, Date_of_Birth, Country_ISO, Item, Amount, Order_Date,
    Status, Shipping_Date, Status_Update_Date FROM released"""
