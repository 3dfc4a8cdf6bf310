"""Quality rules on hand-sized tables that pin the NULL and boundary behaviour."""

import datetime as dt
from decimal import Decimal

from starcheck.operators.checks import shipment_order_link
from starcheck.operators.suite import run_checks
from starcheck.plans.model import sales_suite
from starcheck.sources.schemas import RAW_SCHEMAS

RUN_TS = dt.datetime(2025, 1, 1)


def _customers(spark, rows):
    full = [(*r, None, None) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["stg_customer"])


def _orders(spark, rows):
    full = [(i, item, None if a is None else Decimal(a), c, None) for i, item, a, c in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["stg_order"])


def _shipping(spark, rows):
    full = [(i, s, c, None, None, None) for i, s, c in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["stg_shipping"])


def hand_tables(spark):
    customers = _customers(
        spark,
        [
            (1, "Ana", "Ito", 29, "USA"),
            (2, "Bo", "Kim", 30, "UK"),
            (3, "", None, 0, "UK"),
            (4, "Di", "Roy", 120, None),
            (5, "Ed", "Fox", 121, "UAE"),
            (5, "Ed", "Fox", -1, "UAE"),
            (5, "Ed", "Fox", None, "UAE"),
            (None, "Gu", "Lee", 40, "USA"),
            (None, "Hal", "Day", 41, "USA"),
        ],
    )
    orders = _orders(
        spark,
        [
            (10, "Mouse", "300", 1),
            (11, None, "0.01", 1),
            (12, "Desk", "0", 2),
            (12, "Desk", "-5", 2),
            (13, "Lamp", None, 99),
            (14, "Lamp", "50", None),
            (None, "Mouse", "20", 1),
            (None, "Mouse", "20", 1),
        ],
    )
    shipping = _shipping(
        spark,
        [
            (100, "Pending", 1),
            (101, "Delivered", 2),
            (101, "pending", 2),
            (102, None, 3),
            (103, "Lost", 99),
            (104, "Pending", None),
            (None, "Delivered", 4),
        ],
    )
    return {"stg_customer": customers, "stg_order": orders, "stg_shipping": shipping}


def _log(spark, tables):
    rows = run_checks(tables, sales_suite(RUN_TS), RUN_TS).collect()
    return {r.table_name: r for r in rows}


def test_counters_follow_the_rules(spark):
    log = _log(spark, hand_tables(spark))
    c, o, s = log["Customer"], log["Order"], log["Shipping"]
    assert (c.completeness_errors, c.uniqueness_errors, c.range_errors, c.referential_errors) == (4, 2, 2, 0)
    assert (o.completeness_errors, o.referential_errors, o.uniqueness_errors, o.range_errors) == (4, 2, 2, 2)
    # 'pending' breaks the domain rule (case counts); a NULL status never does.
    assert (s.completeness_errors, s.domain_errors, s.referential_errors, s.uniqueness_errors) == (3, 2, 2, 1)
    assert s.ship_order_link_errors == 5
    assert {r.overall_result for r in log.values()} == {"FAIL"}
    assert {r.future_date_errors for r in log.values()} == {0}
    assert {r.check_timestamp for r in log.values()} == {RUN_TS}


def test_empty_tables_pass_with_zero_counters(spark):
    tables = {
        "stg_customer": spark.createDataFrame([], RAW_SCHEMAS["stg_customer"]),
        "stg_order": spark.createDataFrame([], RAW_SCHEMAS["stg_order"]),
        "stg_shipping": spark.createDataFrame([], RAW_SCHEMAS["stg_shipping"]),
    }
    log = _log(spark, tables)
    assert set(log) == {"Customer", "Order", "Shipping"}
    for row in log.values():
        assert row.overall_result == "PASS"
        assert all(row[c] == 0 for c in row.asDict() if c.endswith("_errors"))


def test_link_counts_null_order_ids_through_the_customer(spark):
    # Shipment of customer 1 counts once per order of customer 1 with a NULL id (2 here);
    # customers without orders, and NULL customers, count 1 each.
    t = hand_tables(spark)
    row = shipment_order_link(t["stg_shipping"], t["stg_order"]).first()
    assert row.ship_order_link_errors == 5
    assert row.shipments_without_customer_orders == 3


def test_clean_tables_pass(spark):
    customers = _customers(spark, [(1, "A", "B", 20, "X")])
    orders = _orders(spark, [(10, "Mouse", "5", 1)])
    shipping = _shipping(spark, [(100, "Delivered", 1)])
    log = _log(spark, {"stg_customer": customers, "stg_order": orders, "stg_shipping": shipping})
    assert {r.overall_result for r in log.values()} == {"PASS"}


def test_future_date_rule_is_opt_in_and_joins_the_verdict(spark):
    customers = spark.createDataFrame(
        [(1, "A", "B", 20, "X", dt.date(2030, 1, 1), "XA")], RAW_SCHEMAS["stg_customer"]
    )
    orders = spark.createDataFrame(
        [(10, "M", Decimal("5"), 1, dt.datetime(2025, 1, 1, 0, 0, 1))], RAW_SCHEMAS["stg_order"]
    )
    shipping = spark.createDataFrame(
        [(100, "Delivered", 1, 10, dt.date(2025, 1, 1), dt.date(2025, 1, 2))], RAW_SCHEMAS["stg_shipping"]
    )
    tables = {"stg_customer": customers, "stg_order": orders, "stg_shipping": shipping}
    plain = _log(spark, tables)
    assert {r.future_date_errors for r in plain.values()} == {0}
    log = {r.table_name: r for r in run_checks(tables, sales_suite(RUN_TS, future_dates=True), RUN_TS).collect()}
    assert log["Customer"].future_date_errors == 1
    assert log["Order"].future_date_errors == 1
    assert log["Shipping"].future_date_errors == 1
    assert log["Customer"].overall_result == "FAIL"
