"""Quality checks beyond the quality log: drill-downs, feeds, dates and profiles.

Every check pre-aggregates on its grouping key before joining, so the join
input is one row per key rather than one per source row, and heavy keys are
combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcheck.functions.columns import as_date, calendar_age, country_code, fold_text
from starcheck.operators.frames import distinct_rows, one_row
from starcheck.operators.rules import LinkedThrough, link_profile


def shipment_order_link(shipping: DataFrame, orders: DataFrame, via: str = "Customer_ID", order_id: str = "Order_ID") -> DataFrame:
    """The link counter of the quality log and the plain count of shipments whose customer has no order.

    A shipment whose customer is NULL or has no order counts 1; otherwise it
    counts once per order of that customer with a NULL order id.  Shipments are
    collapsed to one row per customer before the join, and so are orders, so no
    row pair of the many-to-many relation is ever produced.
    """
    rule = LinkedThrough(via, "orders", order_id)
    per_customer = shipping.groupBy(F.col(via)).count()
    linked = per_customer.join(link_profile({"orders": orders}, rule), via, "left")
    no_orders = F.col("_link_rows").isNull()
    weight = F.when(no_orders, F.lit(1)).otherwise(F.col("_link_null_ids"))
    return linked.agg(
        F.coalesce(F.sum(F.col("count") * weight), F.lit(0)).cast("bigint").alias("ship_order_link_errors"),
        F.coalesce(F.sum(F.when(no_orders, F.col("count"))), F.lit(0)).cast("bigint").alias(
            "shipments_without_customer_orders"
        ),
    )


def order_line_checks(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Counters for order lines: completeness, quantity range, both links and exact repeats."""
    rows = distinct_rows(lines.select("Order_ID", "Product_ID", "Quantity"))
    n = F.col("_copies")
    base = rows.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
        F.coalesce(
            F.sum(F.when(F.col("Order_ID").isNull() | F.col("Product_ID").isNull() | F.col("Quantity").isNull(), n)),
            F.lit(0),
        ).alias("completeness_errors"),
        F.coalesce(F.sum(F.when(F.col("Quantity") <= 0, n)), F.lit(0)).alias("range_errors"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"),
    )
    by_order = rows.groupBy("Order_ID").agg(F.sum(n).alias("n"))
    order_orphans = by_order.join(orders.select("Order_ID").distinct(), "Order_ID", "left_anti").agg(
        F.sum("n").alias("order_referential_errors")
    )
    by_product = rows.groupBy("Product_ID").agg(F.sum(n).alias("n"))
    product_orphans = by_product.join(products.select("Product_ID").distinct(), "Product_ID", "left_anti").agg(
        F.sum("n").alias("product_referential_errors")
    )
    cols = [
        "row_count",
        "completeness_errors",
        "range_errors",
        "order_referential_errors",
        "product_referential_errors",
        "repeated_rows",
    ]
    out = one_row([base, order_orphans, product_orphans], cols)
    errors = cols[1:5]
    ok = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in errors])
    return out.withColumn("overall_result", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Every non-NULL key held by several rows, with its rows, distinct rows and whether they conflict."""
    per_row = distinct_rows(df).where(F.col(key).isNotNull())
    per_key = per_row.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("bigint"),
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows and repeats of one table; NULLs compare equal, text exactly."""
    return distinct_rows(df).agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def age_vs_dob(customers: DataFrame, as_of) -> DataFrame:
    """Customer rows whose typed Age differs from the calendar age of their birth date."""
    derived = calendar_age(as_of_value(as_of), F.col("Date_of_Birth"))
    return customers.where(
        F.col("Age").isNotNull() & F.col("Date_of_Birth").isNotNull() & (F.col("Age") != derived)
    ).select("Customer_ID", "Age", "Date_of_Birth", derived.alias("derived_age"))


def as_of_value(value):
    return F.lit(as_date(value))


def country_reference(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer country codes and names checked against the country dimension.

    Customers are first reduced to one row per raw (code, name) pair, so the
    join with the dimension sees only the distinct values found.
    """
    pairs = customers.groupBy("Country_ISO", "Country").agg(F.count(F.lit(1)).alias("rows"))
    dim = countries.select(F.col("Country_ISO").alias("_code"), F.col("Country_Name").alias("_name"), F.lit(True).alias("_known"))
    joined = pairs.join(dim, country_code("Country_ISO") == F.col("_code"), "left")
    problem = (
        F.when(country_code("Country_ISO").isNull(), F.lit("missing_code"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(
            F.col("Country").isNotNull()
            & (F.col("_name").isNull() | (fold_text("Country") != fold_text("_name"))),
            F.lit("name_mismatch"),
        )
    )
    return joined.select("Country_ISO", "Country", problem.alias("problem"), F.col("rows").cast("bigint")).where(
        F.col("problem").isNotNull()
    )


def shipping_date_order(shipping: DataFrame, orders: DataFrame, run_ts) -> DataFrame:
    """Counters for shipment dates: shipped before ordered, update before shipping, future and missing."""
    run_day = F.lit(as_date(run_ts))
    ship, upd = F.col("Shipping_Date"), F.col("Status_Update_Date")
    row_level = shipping.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(upd < ship).alias("update_before_ship"),
        F.count_if((ship > run_day) | (upd > run_day)).alias("future_dates"),
        F.count_if(ship.isNull() | upd.isNull()).alias("missing_dates"),
    )
    latest_order_day = (
        orders.where(F.col("Order_ID").isNotNull() & F.col("Order_Date").isNotNull())
        .groupBy("Order_ID")
        .agg(F.max(F.to_date("Order_Date")).alias("_order_day"))
    )
    shipped = (
        shipping.where(F.col("Order_ID").isNotNull() & ship.isNotNull())
        .groupBy("Order_ID", "Shipping_Date")
        .count()
    )
    early = shipped.join(latest_order_day, "Order_ID").agg(
        F.sum(F.when(F.col("Shipping_Date") < F.col("_order_day"), F.col("count"))).alias("ship_before_order")
    )
    return one_row(
        [row_level, early], ["row_count", "ship_before_order", "update_before_ship", "future_dates", "missing_dates"]
    )


def change_feed_checks(feed: DataFrame, table_name: str, key: str, attrs, run_ts, late_days: int = 30) -> DataFrame:
    """Counters for a dated change feed: missing keys and dates, replays, same-day conflicts, late and future rows."""
    attrs = list(attrs)
    rows = distinct_rows(feed)
    n = F.col("_copies")
    eff = F.col("Effective_Date")
    base = rows.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), n)), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(eff.isNull(), n)), F.lit(0)).alias("null_effective_date"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.datediff("Load_Date", eff) > late_days, n)), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum(F.when(eff > F.lit(as_date(run_ts)), n)), F.lit(0)).alias("future_effective"),
    )
    versions = (
        feed.where(F.col(key).isNotNull() & eff.isNotNull())
        .groupBy(key, "Effective_Date", *attrs)
        .count()
        .groupBy(key, "Effective_Date")
        .count()
    )
    conflicts = versions.agg(F.count_if(F.col("count") > 1).alias("same_day_conflicts"))
    cols = [
        "row_count",
        "null_key",
        "null_effective_date",
        "repeated_rows",
        "same_day_conflicts",
        "late_rows",
        "future_effective",
    ]
    return one_row([base, conflicts], cols).select(F.lit(table_name).alias("table_name"), *cols)
