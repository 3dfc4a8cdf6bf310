"""The star under its table names."""

import datetime as dt

from starcheck.plans import names
from tests.conftest import data_dir


def fact_orders(spark):
    return {r.Order_ID for r in spark.sql("SELECT order_id AS Order_ID FROM sales_fact.fact_sales").collect()}


def test_schemas_and_tables_are_described(spark, work_dir):
    names.warehouse_publish(spark, data_dir("odd"), work_dir=work_dir)
    assert spark.catalog.getDatabase("sales_dim").description == "Type-2 dimensions for the Sales DW"
    rows = spark.sql("DESCRIBE TABLE EXTENDED sales_dim.dim_product").where("col_name = 'Comment'").collect()
    assert rows[0].data_type == "Slowly-changing product dimension (T2)"
