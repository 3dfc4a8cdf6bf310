"""One summary of the star for all reports: sales, quantity and product cost with subtotals.

Facts and bridge rows have different grains, so the bridge is summed to one row an order
before the two meet: an amount counts once per order, a quantity once per line.  Orders are
then summed to their month, country, age band and status, and only this small table is
spread over the 16 sets of these columns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.operators.reports import age_band
from starcheck.operators.star import DESCRIPTION
from starcheck.plans.model import AS_OF
from starcheck.plans.warehouse import built_star, on_star, publish_table
from starcheck.sources.schemas import MONEY

GROUPS = ("order_month", "Country_ISO", "age_band", "Status")
SETS = [names for size in range(len(GROUPS) + 1) for names in combinations(GROUPS, size)]


def order_costs(bridge: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Quantity and exact product cost of each order."""
    costs = dim_product.select("Product_SK", F.col("Cost").cast("decimal(24,9)").alias("Cost"))
    lines = bridge.join(costs, "Product_SK", "left")
    cost = F.col("Quantity").cast("decimal(13,0)") * F.col("Cost")
    return lines.groupBy("Order_ID").agg(F.sum("Quantity").alias("total_quantity"), F.sum(cost).cast(MONEY).alias("total_cost"))


def grouped_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Orders, amount, quantity and cost by month, country, age band and status.

    Facts that don't hold their customer's age flag and their status already look them up.
    """
    orders = star["fact_sales"].join(order_costs(star["bridge_order_product"], star["dim_product"]), "Order_ID", "left")
    if not set(DESCRIPTION) <= set(orders.columns):
        orders = orders.join(star["dim_customer"].select("Customer_SK", "Under30_Flag"), "Customer_SK", "left")
        orders = orders.join(star["dim_ship_status"].select("ShipStatus_SK", "Status"), "ShipStatus_SK", "left")
    orders = orders.withColumn("age_band", age_band(F.col("Under30_Flag"))).withColumn("order_month", F.trunc(F.to_date("Order_Date"), "month"))
    return orders.groupBy(*GROUPS).agg(
        F.count("*").alias("orders"), F.sum("Amount").alias("total_amount"), *(F.sum(c).alias(c) for c in ("total_quantity", "total_cost"))
    )


def summarise(star: dict[str, DataFrame]) -> DataFrame:
    """Orders, amount, quantity and cost for every subset of month, country, age band and status."""
    measures = ("orders", "total_amount", "total_quantity", "total_cost")
    cube = grouped_sales(star).cube(*GROUPS).agg(*(F.sum(c).alias(c) for c in measures), F.grouping_id().alias("left_out"))
    # grouping_id has a bit for each column left out, the first column's being the highest.
    named = [F.when(F.col("left_out").bitwiseAND(8 >> k) == 0, F.lit(name)) for k, name in enumerate(GROUPS)]
    money = [F.col(c).cast(MONEY).alias(c) for c in ("total_amount", "total_cost")]
    return cube.select(F.concat_ws(",", *named).alias("grouped_by"), *GROUPS, "orders", money[0], "total_quantity", money[1])


def sales_cube(spark: SparkSession, source_dir: str, as_of=AS_OF, work_dir: str | None = None) -> DataFrame:
    """Write the summary table of the star of these extracts."""
    return publish_table(spark, "sales_cube", summarise(built_star(spark, source_dir, as_of, work_dir)), None, work_dir)


# Orders with their quantity, cost and grouping columns, on top of the star.
SALES_SQL = """, per_order AS (SELECT Order_ID, sum(b.Quantity) AS quantity, sum(b.Quantity * p.Cost::DECIMAL(24,9)) AS cost
    FROM bridge_order_product b LEFT JOIN dim_product p ON b.Product_SK = p.Product_SK GROUP BY 1),
sales AS (SELECT CAST(date_trunc('month', f.Order_Date) AS DATE) AS order_month, f.Country_ISO,
        CASE WHEN c.Under30_Flag THEN 'under_30' WHEN NOT c.Under30_Flag THEN '30_and_over' ELSE 'unknown' END AS age_band,
        s.Status, f.Amount, o.quantity, o.cost
    FROM fact_sales f LEFT JOIN per_order o ON f.Order_ID = o.Order_ID
    LEFT JOIN dim_customer c ON f.Customer_SK = c.Customer_SK
    LEFT JOIN dim_ship_status s ON f.ShipStatus_SK = s.ShipStatus_SK)
"""
CUBE_SQL = on_star(SALES_SQL + " UNION ALL BY NAME ".join(
    f"""(SELECT '{",".join(names)}' AS grouped_by, {", ".join(g if g in names else f"NULL::{'DATE' if g == 'order_month' else 'VARCHAR'} AS {g}"
    for g in GROUPS)}, count(*) AS orders, sum(Amount)::DECIMAL(38,9) AS total_amount, sum(quantity)::BIGINT AS total_quantity,
    sum(cost)::DECIMAL(38,9) AS total_cost FROM sales {"GROUP BY " + ", ".join(names) if names else "HAVING count(*) > 0"})"""
    for names in SETS
))
