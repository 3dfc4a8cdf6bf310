"""Business reports on the star.

Amount belongs to an order, Quantity to an order line: reports aggregate the
fact and the bridge apart and join the results, so an order's amount is
never repeated once per product.  Products are grouped by id and named by
their current version.  Reports on products share one summary of what customers
bought, so the largest join, of bridge and fact, is made once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcheck.operators.scd2 import snapshot


def _names(dim_country: DataFrame) -> DataFrame:
    return dim_country.select("Country_ISO", "Country_Name")


def _with_country_name(df: DataFrame, dim_country: DataFrame) -> DataFrame:
    # A NULL code keeps its own group and gets no name; join null-safely on the code.
    names = _names(dim_country).withColumnRenamed("Country_ISO", "_iso")
    return df.join(names, df["Country_ISO"] == names["_iso"], "left").drop("_iso")


def _current_names(dim_product: DataFrame) -> DataFrame:
    return snapshot(dim_product).select("Product_ID", "Product_Name")


def age_band(flag) -> F.Column:
    return F.when(flag, F.lit("under_30")).when(~flag, F.lit("30_and_over")).otherwise(F.lit("unknown"))


BUYER = ("Customer_ID", "Country_ISO", "age_band")


def purchases(fact, bridge, dim_customer, dim_product, by: tuple[str, ...] = BUYER) -> DataFrame:
    """Quantities bought of each product, by customer, country and age band or some of these.

    Customers seldom buy a product twice, so their lines are left as they are.  By country or
    age band alone, lines are summed before their product is looked up: few rows are left then.
    """
    buyers = dim_customer.select("Customer_SK", "Customer_ID", age_band(F.col("Under30_Flag")).alias("_band"))
    orders = fact.join(buyers, "Customer_SK", "left").select(
        "Order_ID", "Customer_ID", "Country_ISO", F.coalesce("_band", F.lit("unknown")).alias("age_band")
    )
    lines = bridge.join(orders, "Order_ID").select(*by, "Product_SK", "Quantity")
    if "Customer_ID" not in by:
        lines = lines.groupBy(*by, "Product_SK").agg(F.sum("Quantity").alias("Quantity"))
    return lines.join(dim_product.select("Product_SK", "Product_ID"), "Product_SK").drop("Product_SK")


def pending_by_country(fact, dim_ship_status, dim_country) -> DataFrame:
    """Amount of orders whose current status is exactly 'Pending', per country."""
    pending = dim_ship_status.where(F.col("Status") == F.lit("Pending")).select("ShipStatus_SK")
    per_country = (
        fact.join(pending, "ShipStatus_SK", "left_semi")
        .groupBy("Country_ISO")
        .agg(F.sum("Amount").alias("total_amount"))
    )
    return _with_country_name(per_country, dim_country).select("Country_ISO", "Country_Name", "total_amount")


def customer_totals(fact, bought, dim_customer, dim_product) -> DataFrame:
    """Per customer: transactions, total quantity, total amount and products bought with quantities.

    The product list has one element per distinct product a customer bought,
    so its size is bounded by the catalogue, not by the number of orders.
    """
    f = fact.join(dim_customer.select("Customer_SK", "Customer_ID"), "Customer_SK").select(
        "Order_ID", "Customer_ID", "Amount"
    )
    orders = f.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"), F.sum("Amount").alias("total_amount")
    )
    per_product = (
        bought.groupBy("Customer_ID", "Product_ID")
        .agg(F.sum("Quantity").cast("bigint").alias("quantity"))
        .join(_current_names(dim_product), "Product_ID", "left")
    )
    products = per_product.groupBy("Customer_ID").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.array_sort(F.collect_list(F.struct("Product_ID", "Product_Name", "quantity"))).alias("products"),
    )
    empty = F.array().cast("array<struct<Product_ID:bigint,Product_Name:string,quantity:bigint>>")
    return orders.join(products, "Customer_ID", "left").select(
        "Customer_ID",
        "transactions",
        F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
        "total_amount",
        F.coalesce("products", empty).alias("products"),
    )


def _top(per_group: DataFrame, group: str) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("total_quantity").desc())
    return per_group.where(F.col("total_quantity").isNotNull()).withColumn("_r", F.rank().over(w)).where(
        F.col("_r") == 1
    ).drop("_r")


def top_product_by_country(bought, dim_product, dim_country) -> DataFrame:
    """The products with the greatest total quantity in each country, ties kept."""
    per = bought.groupBy("Country_ISO", "Product_ID").agg(F.sum("Quantity").cast("bigint").alias("total_quantity"))
    top = _top(per, "Country_ISO").join(_current_names(dim_product), "Product_ID", "left")
    return _with_country_name(top, dim_country).select(
        "Country_ISO", "Country_Name", "Product_ID", "Product_Name", "total_quantity"
    )


def top_product_by_age(bought, dim_product) -> DataFrame:
    """The products with the greatest total quantity for under 30, 30 and over, and unknown age, ties kept."""
    per = bought.groupBy("age_band", "Product_ID").agg(F.sum("Quantity").cast("bigint").alias("total_quantity"))
    return _top(per, "age_band").join(_current_names(dim_product), "Product_ID", "left").select(
        "age_band", "Product_ID", "Product_Name", "total_quantity"
    )


def min_country(fact, dim_country) -> DataFrame:
    """Countries with the fewest transactions and with the lowest sales, each labelled, ties kept."""
    per = (
        fact.where(F.col("Country_ISO").isNotNull())
        .groupBy("Country_ISO")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transactions"), F.sum("Amount").alias("total_amount"))
    )
    least = per.agg(F.min("transactions").alias("_t"), F.min("total_amount").alias("_a")).withColumn("_k", F.lit(1))
    tagged = per.withColumn("_k", F.lit(1)).join(F.broadcast(least), "_k")
    fewest = tagged.where(F.col("transactions") == F.col("_t")).withColumn("criterion", F.lit("fewest_transactions"))
    lowest = tagged.where(F.col("total_amount") == F.col("_a")).withColumn("criterion", F.lit("lowest_sales"))
    out = fewest.unionByName(lowest)
    return _with_country_name(out, dim_country).select(
        "criterion", "Country_ISO", "Country_Name", "transactions", "total_amount"
    )


def sales_by_country_month(fact, from_month, to_month) -> DataFrame:
    """Orders and amount per country and order month within [from_month, to_month]."""
    month = F.trunc(F.to_date("Order_Date"), "month")
    return (
        fact.where((month >= F.lit(from_month)) & (month <= F.lit(to_month)))
        .groupBy(month.alias("order_month"), "Country_ISO")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("Amount").alias("total_amount"))
    )


def orders_missing_shipment(fact) -> DataFrame:
    return fact.where(F.col("ShipStatus_SK").isNull()).select(
        "Order_ID", "Order_Date", "Customer_SK", "Country_ISO", "Amount"
    )


def distinct_buyers_by_country(fact, dim_customer, rsd: float = 0.01) -> DataFrame:
    """Exact orders and estimated distinct buyers (HyperLogLog++) per country."""
    buyers = fact.join(dim_customer.select("Customer_SK", "Customer_ID"), "Customer_SK", "left")
    return buyers.groupBy("Country_ISO").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("Customer_ID", rsd).cast("double").alias("approx_buyers"),
    )


def amount_quantiles(fact, accuracy: int = 10000) -> DataFrame:
    """Exact count and estimated 0.5, 0.9 and 0.99 quantiles of order amount per country."""
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy)
    agg = (
        fact.where(F.col("Amount").isNotNull())
        .groupBy("Country_ISO")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    )
    return agg.select(
        "Country_ISO",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def heavy_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of the lines with a product.

    Counting per product is an aggregate combined map-side, so the shuffle
    carries one row per product per task; the shares are exact, which is within
    any error an estimate may have.
    """
    per = lines.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("_total")).withColumn("_k", F.lit(1))
    shares = per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        "Product_ID", (F.col("n") / F.col("_total")).cast("double").alias("share")
    )
    return shares.where(F.col("share") >= F.lit(min_share))
