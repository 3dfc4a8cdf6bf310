"""Analyses of the built star: delivery times, products bought together, and restated sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcheck.plans.model import AS_OF, CUT1, CUT2
from starcheck.plans.summary import GROUPS, SALES_SQL, grouped_sales
from starcheck.plans.warehouse import STAR_SOURCES, built_star, on_star, star_ctes, star_of
from starcheck.session import cut_lineage
from starcheck.sources.schemas import MONEY
from starcheck.sources.staging import read_all

MEASURES = ("orders", "total_amount", "total_quantity", "total_cost")


def delivery_times(fact: DataFrame, dim_ship_status: DataFrame) -> DataFrame:
    """Median, 90th percentile and longest delivery time in days, by country and order month.

    An order counts as delivered on the first day of its earliest 'Delivered' version,
    even if a later version says otherwise.  Orders are first counted by their number of
    days, so the exact percentiles need only one row for each.
    """
    first = dim_ship_status.where(F.col("Status") == "Delivered").groupBy("Order_ID").agg(F.min("Effective_From").alias("arrived"))
    place = ["Country_ISO", "order_month"]
    by_days = (
        fact.join(first, "Order_ID", "left")
        .select(
            "Country_ISO",
            F.trunc(F.to_date("Order_Date"), "month").alias("order_month"),
            F.date_diff("arrived", F.to_date("Order_Date")).alias("days"),
        )
        .groupBy(*place, "days")
        .agg(F.count("*").alias("n"), F.count("days").alias("delivered"))
    )
    whole = Window.partitionBy(*place)
    so_far = F.sum("delivered").over(whole.orderBy("days"))
    ranked = by_days.select("*", so_far.alias("so_far"), F.sum("delivered").over(whole).alias("total"))
    reached = lambda percent: F.min(F.when(100 * F.col("so_far") >= percent * F.col("total"), F.col("days")))
    return ranked.groupBy(*place).agg(
        F.sum("n").alias("orders"),
        F.sum("delivered").alias("delivered_orders"),
        reached(50).alias("median_days"),
        reached(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def delivery_times_by_country(spark: SparkSession, source_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """How long orders take from purchase to delivery, per country and order month."""
    star = built_star(spark, source_dir, as_of, work_dir)
    return delivery_times(star["fact_sales"], star["dim_ship_status"])


def bought_together(bridge: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do.

    The work is the number of pairs within orders, which are counted in each task
    before they are shuffled.
    """
    bought = bridge.where("Quantity > 0").join(dim_product.select("Product_SK", "Product_ID"), "Product_SK")
    contents = cut_lineage(bought.select("Order_ID", "Product_ID").distinct())
    sold = contents.groupBy("Product_ID").agg(F.count("*").alias("orders"))
    sold_as = lambda side: sold.select(F.col("Product_ID").alias(f"Product_ID_{side}"), F.col("orders").alias(f"orders_{side}"))
    left, right = (contents.select("Order_ID", F.col("Product_ID").alias(f"Product_ID_{side}")) for side in "AB")
    pairs = left.join(right, "Order_ID").where("Product_ID_A < Product_ID_B").groupBy("Product_ID_A", "Product_ID_B")
    all_orders = contents.select(F.count_distinct("Order_ID")).scalar()
    by_chance = F.col("orders_A").cast("double") * F.col("orders_B")
    return (
        pairs.agg(F.count("*").alias("orders_together"))
        .join(sold_as("A"), "Product_ID_A")
        .join(sold_as("B"), "Product_ID_B")
        .withColumn("lift", F.col("orders_together").cast("double") * all_orders / by_chance)
        .select("Product_ID_A", "Product_ID_B", "orders_together", "orders_A", "orders_B", "lift")
    )


def products_bought_together(spark: SparkSession, source_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """Every pair of products bought in one order, with its lift."""
    star = built_star(spark, source_dir, as_of, work_dir)
    return bought_together(star["bridge_order_product"], star["dim_product"])


def restated(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups of sales whose measures differ between two states, with both values."""
    states = old.withColumn("state", F.lit("old")).unionByName(new.withColumn("state", F.lit("new")))
    both = states.groupBy(*GROUPS).agg(
        *(F.max(F.when(F.col("state") == state, F.col(m))).alias(f"{state}_{m}") for m in MEASURES for state in ("old", "new"))
    )
    both = both.fillna(0, ["old_orders", "new_orders"])
    return both.where(reduce(lambda a, b: a | b, (~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in MEASURES)))


def report_restatement(spark: SparkSession, source_dir: str, as_of=AS_OF, cut1=CUT1, cut2=CUT2) -> DataFrame:
    """Sales figures as reported after the loads up to ``cut1`` that the loads up to ``cut2`` change."""
    arriving = ["customer_feed", "product_feed", "stg_shipping_history"]
    tables = read_all(spark, source_dir, [*(t for t in STAR_SOURCES if t != "stg_shipping"), "stg_shipping_history"])

    def sales(until) -> DataFrame:
        known = tables | {t: tables[t].where(F.col("Load_Date") <= F.lit(until)) for t in arriving}
        known["stg_shipping"] = known["stg_shipping_history"].drop("Load_Date")
        found = grouped_sales(star_of(known, as_of, described=True))
        return found.select(*GROUPS, *(F.col(m).cast(MONEY).alias(m) if m in ("total_amount", "total_cost") else m for m in MEASURES))

    return restated(sales(cut1), sales(cut2))


# Reference SQL for DuckDB.
DELIVERY_SQL = on_star(""", arrived AS (SELECT Order_ID, min(Effective_From) AS day FROM dim_ship_status WHERE Status = 'Delivered' GROUP BY 1),
found AS (SELECT Country_ISO, CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, count(*) AS orders, count(day) AS n,
    list_sort(list(day - CAST(Order_Date AS DATE)) FILTER (WHERE day IS NOT NULL)) AS days
    FROM fact_sales f LEFT JOIN arrived a ON f.Order_ID = a.Order_ID GROUP BY 1, 2)
SELECT Country_ISO, order_month, orders, n AS delivered_orders, days[(n + 1) // 2]::INT AS median_days,
    days[(9 * n + 9) // 10]::INT AS p90_days, days[n]::INT AS max_days FROM found""")
TOGETHER_SQL = on_star(""", contents AS (SELECT DISTINCT Order_ID, Product_ID FROM bridge_order_product b
    JOIN dim_product p ON b.Product_SK = p.Product_SK WHERE Quantity > 0),
sold AS (SELECT Product_ID, count(*) AS n FROM contents GROUP BY 1),
pairs AS (SELECT a.Product_ID AS Product_ID_A, b.Product_ID AS Product_ID_B, count(*) AS orders_together
    FROM contents a JOIN contents b ON a.Order_ID = b.Order_ID AND a.Product_ID < b.Product_ID GROUP BY 1, 2)
SELECT p.*, a.n AS orders_A, b.n AS orders_B,
    orders_together::DOUBLE * (SELECT count(DISTINCT Order_ID) FROM contents) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN sold a ON a.Product_ID = Product_ID_A JOIN sold b ON b.Product_ID = Product_ID_B""")


def _sales_sql(until) -> str:
    """Grouped sales of the star as known on a load day."""
    return f"""(WITH stg_shipping AS (SELECT * EXCLUDE (Load_Date) FROM stg_shipping_history WHERE Load_Date <= DATE '{until}'),
    {star_ctes(AS_OF, until)} {SALES_SQL}
    SELECT {", ".join(GROUPS)}, count(*) AS orders, sum(Amount)::DECIMAL(38,9) AS total_amount, sum(quantity)::BIGINT AS total_quantity,
        sum(cost)::DECIMAL(38,9) AS total_cost FROM sales GROUP BY ALL)"""


RESTATEMENT_SQL = f"""
SELECT {", ".join(f"coalesce(o.{g}, n.{g}) AS {g}" for g in GROUPS)}, coalesce(o.orders, 0) AS old_orders, coalesce(n.orders, 0) AS new_orders,
    {", ".join(f"o.{m} AS old_{m}, n.{m} AS new_{m}" for m in MEASURES[1:])}
FROM {_sales_sql(CUT1)} o FULL JOIN {_sales_sql(CUT2)} n ON {" AND ".join(f"o.{g} IS NOT DISTINCT FROM n.{g}" for g in GROUPS)}
WHERE {" OR ".join(f"o.{m} IS DISTINCT FROM n.{m}" for m in MEASURES)}"""
