"""Estimates against exact answers computed the long way, within their stated error bounds."""

import math

from pyspark.sql import functions as F

from starcheck.plans import profiling, quality
from starcheck.operators import profile as prof
from starcheck.sources.staging import read_all
from tests.conftest import data_dir

SCALES = ("odd", "sf0.01")


def test_profile_estimates_within_five_percent(spark):
    for scale in SCALES:
        source = data_dir(scale)
        exact = {(r.table_name, r.column_name): r.distinct_count for r in profiling.profile_column_stats(spark, source).collect()}
        for r in profiling.approx_profile_distinct(spark, source).collect():
            truth = exact[(r.table_name, r.column_name)]
            assert abs(r.approx_distinct - truth) <= 0.05 * truth, (r.table_name, r.column_name)


def test_configured_rules_reproduce_the_quality_run(spark):
    source = data_dir("odd")
    config = [
        {"label": "Customer", "table": "stg_customer", "rules": [
            {"kind": "complete", "columns": ["Customer_ID", "First", "Last", "Age"]},
            {"kind": "unique", "columns": ["Customer_ID"]},
            {"kind": "range", "column": "Age", "ge": 0, "le": 120},
        ]},
        {"label": "Order", "table": "stg_order", "rules": [
            {"kind": "complete", "columns": ["Order_ID", "Customer_ID", "Amount"]},
            {"kind": "reference", "columns": ["Customer_ID"], "parent": "stg_customer"},
            {"kind": "unique", "columns": ["Order_ID"]},
            {"kind": "range", "column": "Amount", "gt": 0},
        ]},
    ]
    configured = {r.table_name: r.asDict() for r in quality.dq_configurable_rules(spark, source, config).collect()}
    standard = {r.table_name: r.asDict() for r in quality.quality_log_rows(spark, source).collect()}
    for label in ("Customer", "Order"):
        assert configured[label] == standard[label]


def test_default_configured_rules_count_like_plain_queries(spark):
    source = data_dir("odd")
    t = read_all(spark, source)
    rows = {r.table_name: r for r in quality.dq_configurable_rules(spark, source).collect()}
    lines = t["stg_order_line"]
    orphans = lines.join(t["stg_order"].select("Order_ID").distinct(), "Order_ID", "left_anti").count() + lines.join(
        t["product_feed"].select("Product_ID").distinct(), "Product_ID", "left_anti"
    ).count()
    assert rows["stg_order_line"].referential_errors == orphans
    assert rows["stg_order_line"].range_errors == lines.where(F.col("Quantity") <= 0).count()
    seq_repeats = t["product_feed"].groupBy("Seq").count().where(F.col("count") > 1).count()
    assert rows["product_feed"].uniqueness_errors == seq_repeats


def test_exact_profile_counts_match_a_plain_count(spark):
    tables = read_all(spark, data_dir("odd"), ["stg_customer"])
    stats = {r.column_name: r for r in prof.column_stats(tables).collect()}
    df = tables["stg_customer"]
    assert stats["Last"].distinct_count == df.select("Last").where(F.col("Last").isNotNull()).distinct().count()
    assert stats["Last"].max_length == df.agg(F.max(F.char_length("Last"))).first()[0]
