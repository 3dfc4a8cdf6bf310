"""The sales star: country dimension, sales fact, order-product bridge and their rejects.

Keys are looked up by natural key plus a validity interval: an order takes the
customer version valid on its order day, a line the product version valid on
its order's day.  These are equi-joins on the natural key with the interval as
an extra condition; a heavy key (a guest account, a best-selling product) is
split by adaptive skew-join handling, and a dimension small enough at run time
is broadcast by adaptive execution.  A key's versions are joined in blocks, so a
row meets about the square root of their number instead of all.  Rows that cannot be resolved are not
dropped silently: they come out as rejects with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcheck.functions.columns import country_code, key_from_offset, key_offset
from starcheck.operators.frames import distinct_rows
from starcheck.operators.scd2 import snapshot
from starcheck.session import stored

ORDER_COLUMNS = ("Order_ID", "Item", "Amount", "Customer_ID", "Order_Date")
FACT_COLUMNS = ("Order_ID", "Order_Date", "Customer_SK", "Country_ISO", "ShipStatus_SK", "Amount")
# Of the customer version and the shipping status that an order points to.
DESCRIPTION = ("Under30_Flag", "Status")
LINE_COLUMNS = ("Order_ID", "Product_ID", "Quantity")


def dim_country(country_ref: DataFrame) -> DataFrame:
    """One row per normalised ISO code; the smallest non-NULL name, in byte order, wins a conflict."""
    return (
        country_ref.select(country_code("Country_ISO").alias("Country_ISO"), "Country_Name")
        .where(F.col("Country_ISO").isNotNull())
        .groupBy("Country_ISO")
        .agg(F.min("Country_Name").alias("Country_Name"))
    )


def customer_country(customers: DataFrame) -> DataFrame:
    """Per customer, the smallest normalised non-blank ISO code among its extract rows."""
    return (
        customers.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.min(country_code("Country_ISO")).alias("Country_ISO"))
    )


def version_blocks(dim: DataFrame, key: str, sk: str, attrs: tuple[str, ...] = ()) -> DataFrame:
    """A history's versions in blocks of consecutive ones: ``key``, the block's interval, and its ``versions``.

    A version holds its interval, its surrogate key as ``sk`` and the columns ``attrs``.

    A key with n versions has about sqrt(n) blocks of sqrt(n) versions; most keys have one of each.
    """
    of_key = Window.partitionBy(key)
    version = F.struct("Effective_From", "Effective_To", F.col(sk).alias("sk"), *attrs)
    numbered = dim.select(
        key,
        version.alias("version"),
        F.row_number().over(of_key.orderBy("Effective_From", sk)).alias("n"),
        F.ceil(F.sqrt(F.count(F.lit(1)).over(of_key))).alias("size"),
    )
    blocks = numbered.groupBy(key, F.floor((F.col("n") - 1) / F.col("size")).alias("block"))
    return blocks.agg(
        F.min("version.Effective_From").alias("Block_From"),
        F.when(F.every(F.col("version.Effective_To").isNotNull()), F.max("version.Effective_To")).alias("Block_To"),
        F.collect_list("version").alias("versions"),
    ).drop("block")


def _within(day: Column, start: Column, end: Column) -> Column:
    return (start <= day) & (end.isNull() | (day < end))


def _version_on(day: Column) -> Column:
    """The version valid on ``day`` in the joined block ``d``, or NULL."""
    valid = F.filter("d.versions", lambda v: _within(day, v["Effective_From"], v["Effective_To"]))
    return F.get(valid, F.lit(0))


def order_headers(orders: DataFrame) -> DataFrame:
    """One row per non-NULL Order_ID: its row when all copies agree, else marked conflicting.

    A single aggregate on Order_ID, combined map-side, decides both: the copies
    agree exactly when the smallest and greatest whole rows are equal.
    """
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS[1:]])
    agg = (
        orders.where(F.col("Order_ID").isNotNull())
        .groupBy("Order_ID")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    return agg.select(
        "Order_ID",
        *[F.col(f"_lo.{c}").alias(c) for c in ORDER_COLUMNS[1:]],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflicting"),
    )


def resolve_orders(
    orders: DataFrame, dim_customer: DataFrame, customers: DataFrame, dim_ship_status: DataFrame, described: bool = False
) -> DataFrame:
    """Every non-NULL Order_ID with its keys resolved, or the reason it cannot enter the fact.

    Joins the current ship status while the headers are still partitioned by
    Order_ID, then one lookup of customer versions with their country.  The lookup
    is stored first: a second operator on Customer_ID in the same plan would keep
    adaptive execution from splitting the orders of a dominant customer.

    With ``described`` an order also takes ``DESCRIPTION`` from the versions it meets, so
    that it need not be shuffled again to look them up by their surrogate keys.
    """
    heads = order_headers(orders)
    # The status key travels as its offset until the customers are joined.
    offset = key_offset("ShipStatus_SK", "Order_ID").alias("ShipStatus_SK")
    status = snapshot(dim_ship_status).select("Order_ID", offset, *(["Status"] if described else []))
    heads = heads.join(status, "Order_ID", "left")
    day = F.to_date(F.col("h.Order_Date"))
    attrs = ("Under30_Flag",) if described else ()
    versions = version_blocks(dim_customer, "Customer_ID", "Customer_SK", attrs)
    cust = stored(versions.join(customer_country(customers), "Customer_ID", "left")).alias("d")
    lookup = F.col("h.Customer_ID") == F.col("d.Customer_ID")
    valid = _within(day, F.col("d.Block_From"), F.col("d.Block_To"))
    resolved = heads.alias("h").join(cust, lookup & valid & ~F.col("h._conflicting"), "left")
    version = _version_on(day)
    resolved = resolved.select("h.*", version["sk"].alias("Customer_SK"), *(version[a].alias(a) for a in attrs), "d.Country_ISO")
    reason = (
        F.when(F.col("_conflicting"), F.lit("conflicting_order"))
        .when(F.col("Customer_ID").isNull(), F.lit("null_customer_id"))
        .when(F.col("Order_Date").isNull(), F.lit("null_order_date"))
        .when(F.col("Customer_SK").isNull(), F.lit("no_customer_version"))
    )
    return resolved.withColumn("reason", reason).withColumn("ShipStatus_SK", key_from_offset("ShipStatus_SK", "Order_ID"))


def fact_from_resolved(resolved: DataFrame) -> DataFrame:
    """The sales fact; described orders keep their description."""
    described = [c for c in DESCRIPTION if c in resolved.columns]
    return resolved.where(F.col("reason").isNull()).select(*FACT_COLUMNS, *described)


def fact_rejects_from_resolved(orders: DataFrame, resolved: DataFrame, store=lambda refused: refused) -> DataFrame:
    """Distinct order rows that gave no fact row, with the first reason that applies.

    ``store`` may keep the refused order ids, so that their size is known before the join.
    """
    nulls = (
        distinct_rows(orders.where(F.col("Order_ID").isNull()).select(*ORDER_COLUMNS))
        .drop("_copies")
        .withColumn("reason", F.lit("null_order_id"))
    )
    refused = store(resolved.where(F.col("reason").isNotNull()).select("Order_ID", "reason"))
    rows = distinct_rows(orders.join(refused, "Order_ID").select(*ORDER_COLUMNS, "reason")).drop("_copies")
    return nulls.unionByName(rows)


def build_fact(orders, dim_customer, customers, dim_ship_status) -> tuple[DataFrame, DataFrame]:
    """The sales fact, one row per order, and the order rows it rejects."""
    resolved = resolve_orders(orders, dim_customer, customers, dim_ship_status)
    return fact_from_resolved(resolved), fact_rejects_from_resolved(orders, resolved)


def resolve_lines(lines: DataFrame, fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every order line with its product version, or the reason the bridge cannot take it."""
    orders = fact.select("Order_ID", F.to_date("Order_Date").alias("_day"), F.lit(True).alias("_in_fact"))
    with_day = lines.join(orders, "Order_ID", "left")
    # Stored first for the same reason as the customers' lookup.
    prod = stored(version_blocks(dim_product, "Product_ID", "Product_SK")).alias("d")
    valid = _within(F.col("l._day"), F.col("d.Block_From"), F.col("d.Block_To"))
    resolved = with_day.alias("l").join(prod, (F.col("l.Product_ID") == F.col("d.Product_ID")) & valid, "left")
    resolved = resolved.select(*[F.col(f"l.{c}") for c in LINE_COLUMNS], "l._in_fact", _version_on(F.col("l._day"))["sk"].alias("Product_SK"))
    reason = (
        F.when(F.col("Order_ID").isNull(), F.lit("null_order_id"))
        .when(F.col("_in_fact").isNull(), F.lit("order_not_in_fact"))
        .when(F.col("Product_ID").isNull(), F.lit("null_product_id"))
        .when(F.col("Product_SK").isNull(), F.lit("no_product_version"))
    )
    return resolved.withColumn("reason", reason).drop("_in_fact")


def bridge_from_resolved(resolved: DataFrame, ranged: bool = False) -> DataFrame:
    """Quantity per (order, product version), summed over all accepted lines, NULLs ignored.

    With ``ranged`` the lines are range-partitioned on the bridge's key, which serves both
    the sums and the layout of the written table.  Range bounds are sampled, so ``resolved``
    should be stored.
    """
    accepted = resolved.where(F.col("reason").isNull()).select("Order_ID", "Product_SK", "Quantity")
    if ranged:
        accepted = accepted.repartitionByRange("Order_ID", "Product_SK")
    return (
        accepted.groupBy("Order_ID", "Product_SK")
        .agg(F.sum("Quantity").cast("bigint").alias("Quantity"))
    )


def bridge_rejects_from_resolved(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def build_bridge(lines, fact, dim_product) -> tuple[DataFrame, DataFrame]:
    """The order-product bridge and the lines it rejects."""
    resolved = resolve_lines(lines, fact, dim_product)
    return bridge_from_resolved(resolved), bridge_rejects_from_resolved(resolved)


def sales_by_product(bridge, fact, dim_customer, dim_country_df, dim_product, dim_ship_status) -> DataFrame:
    """Orders expanded to product grain with their attributes; the order amount is left out on purpose.

    Amount belongs to the whole order: repeating it on each product row would
    count it once per product.
    """
    # What belongs to an order is looked up before its products multiply the rows.
    orders = fact.join(dim_customer.select("Customer_SK", "Customer_ID"), "Customer_SK", "left")
    orders = orders.join(dim_ship_status.select("ShipStatus_SK", "Status"), "ShipStatus_SK", "left")
    orders = orders.join(dim_country_df, "Country_ISO", "left")
    out = bridge.join(orders, "Order_ID").join(dim_product.select("Product_SK", "Product_ID", "Product_Name"), "Product_SK", "left")
    return out.select(
        "Order_ID",
        "Order_Date",
        "Customer_ID",
        "Country_ISO",
        "Country_Name",
        "Product_ID",
        "Product_Name",
        "Status",
        "Quantity",
    )


def refresh_status(fact: DataFrame, dim_ship_status: DataFrame) -> DataFrame:
    """Point every fact at the current status version of its order; other columns stay as they are."""
    status = snapshot(dim_ship_status).select("Order_ID", F.col("ShipStatus_SK").alias("_new_sk"))
    return fact.join(status, "Order_ID", "left").select(
        *[F.col("_new_sk").alias(c) if c == "ShipStatus_SK" else F.col(c) for c in FACT_COLUMNS]
    )
