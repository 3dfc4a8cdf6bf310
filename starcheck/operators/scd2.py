"""Type-2 history from dated change feeds.

A feed row states a key's attributes from its effective date on.  Building a
dimension takes three steps, all keyed by the natural key:

1. one statement per key and day: the greatest arrival sequence wins.  This is
   an aggregate, combined map-side, so a key with many rows is reduced to at
   most one row per day before it is shuffled;
2. in date order, a day opens a version when it is the key's first or its
   attributes differ from the previous day's, compared null-safely;
3. each version ends where the next begins (half-open intervals); the last
   one is current.

Steps 2 and 3 are windows over one key's days, bounded by the number of
distinct days rather than by the number of feed rows.  Arrival order and load
dates never change the result, which is what makes an incremental apply equal
to a rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcheck.functions.columns import surrogate_key, under_age


def latest_per_day(
    feed: DataFrame, key: str, attrs, date: str = "Effective_Date", seq: str = "Seq", apart: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (key, day): the attributes of the greatest ``seq``; NULL keys and dates are dropped.

    ``apart`` names columns whose values keep several histories of one key apart.
    """
    attrs = list(attrs)
    order = [seq] if seq else []
    winner = F.max(F.struct(*[F.col(c) for c in order + attrs])).alias("_w")
    return (
        feed.where(F.col(key).isNotNull() & F.col(date).isNotNull())
        .groupBy(*apart, F.col(key), F.col(date).alias("_day"))
        .agg(winner)
        .select(*apart, key, "_day", *[F.col(f"_w.{c}").alias(c) for c in attrs])
    )


def versions(daily: DataFrame, key: str, attrs, sk: str, day: str = "_day", apart: tuple[str, ...] = ()) -> DataFrame:
    """Collapse one-row-per-day statements into versions with intervals, flags and surrogate keys."""
    attrs = list(attrs)
    w = Window.partitionBy(*apart, key).orderBy(day)
    state = F.struct(*[F.col(c) for c in attrs])
    marked = daily.withColumn("_prev", F.lag(state).over(w))
    opened = marked.where(F.col("_prev").isNull() | ~state.eqNullSafe(F.col("_prev"))).drop("_prev")
    nxt = F.lead(F.col(day)).over(w)
    return opened.select(
        *apart,
        surrogate_key(F.col(key), F.col(day)).alias(sk),
        key,
        *attrs,
        F.col(day).alias("Effective_From"),
        nxt.alias("Effective_To"),
        nxt.isNull().alias("Is_Current"),
    )


def build_scd2(
    feed: DataFrame, key: str, attrs, sk: str, date: str = "Effective_Date", seq: str = "Seq", apart: tuple[str, ...] = ()
) -> DataFrame:
    """Type-2 dimension of ``attrs`` per ``key`` from a dated feed."""
    return versions(latest_per_day(feed, key, attrs, date, seq, apart), key, attrs, sk, apart=apart)


PRODUCT_ATTRS = ("Product_Name", "Cost")
CUSTOMER_ATTRS = ("First_Name", "Last_Name", "DOB")


def product_dimension(feed: DataFrame) -> DataFrame:
    """Product versions of name and cost."""
    return build_scd2(feed, "Product_ID", PRODUCT_ATTRS, "Product_SK")


def customer_dimension(feed: DataFrame, as_of, apart: tuple[str, ...] = ()) -> DataFrame:
    """Customer versions of names and birth date, with the under-30 flag derived as of ``as_of``.

    The flag is derived after versioning, so it never opens a version.
    """
    dim = build_scd2(feed, "Customer_ID", CUSTOMER_ATTRS, "Customer_SK", apart=apart)
    return dim.select(
        *apart,
        "Customer_SK",
        "Customer_ID",
        "First_Name",
        "Last_Name",
        "DOB",
        under_age(F.col("DOB"), as_of).alias("Under30_Flag"),
        "Effective_From",
        "Effective_To",
        "Is_Current",
    )


def ship_status_statements(shipping: DataFrame) -> DataFrame:
    """Status statements of shipments: 'Pending' on the shipping day, the status on its update day.

    A status statement outranks 'Pending' on the same day; between different
    statuses the greatest in byte order wins.  Returned as (Order_ID, day, rank, Status).
    """
    s = shipping.where(F.col("Order_ID").isNotNull())
    pending = F.struct(F.col("Shipping_Date").alias("_day"), F.lit(0).alias("_rank"), F.lit("Pending").alias("Status"))
    update = F.when(
        F.col("Status") != F.lit("Pending"), F.struct(F.col("Status_Update_Date").alias("_day"), F.lit(1).alias("_rank"), "Status")
    )
    # A shipment without a status, or whose status is 'Pending', has no update: its struct is NULL.
    return s.select("Order_ID", F.inline(F.array(pending, update))).where(F.col("_day").isNotNull())


def ship_status_dimension(shipping: DataFrame) -> DataFrame:
    """Shipping-status history per order.

    Orders have few statements, hardly any of them on one day, so combining days before
    the shuffle would save nothing.  An order's rows are shuffled once, for both the
    days and the versions.
    """
    needed = shipping.select("Order_ID", "Status", "Shipping_Date", "Status_Update_Date").where(F.col("Order_ID").isNotNull())
    statements = ship_status_statements(needed.repartition("Order_ID"))
    daily = (
        statements.groupBy("Order_ID", "_day")
        .agg(F.max(F.struct("_rank", "Status")).alias("_w"))
        .select("Order_ID", "_day", F.col("_w.Status").alias("Status"))
    )
    return versions(daily, "Order_ID", ["Status"], "ShipStatus_SK")


def apply_batch(dim: DataFrame, retained: DataFrame, batch: DataFrame, key: str, build) -> DataFrame:
    """Apply a batch of feed rows to a dimension; equal to rebuilding from ``retained`` plus ``batch``.

    Only keys the batch touches are rebuilt, from all their retained feed rows
    and the batch, because a late row can split, merge or shift versions and
    make an earlier no-change row significant.  Untouched keys keep their rows.
    Applying the same batch again changes nothing: a replayed row repeats a
    (key, day, sequence) already held.
    """
    touched = batch.where(F.col(key).isNotNull()).select(key).distinct()
    kept = dim.join(touched, key, "left_anti").select(*dim.columns)
    feed = retained.unionByName(batch).join(touched, key, "left_semi").select(*retained.columns)
    return kept.unionByName(build(feed)).select(*dim.columns)


def snapshot(dim: DataFrame, as_of_day=None) -> DataFrame:
    """The version valid on ``as_of_day`` per key, or the current version when it is None."""
    if as_of_day is None:
        return dim.where(F.col("Is_Current"))
    day: Column = F.lit(as_of_day) if not isinstance(as_of_day, Column) else as_of_day
    return dim.where(
        (F.col("Effective_From") <= day) & (F.col("Effective_To").isNull() | (day < F.col("Effective_To")))
    )


def valid_on(day: Column, dim_alias: str = "d") -> Column:
    """Join condition: the dimension version is valid on ``day`` (half-open interval)."""
    frm, to = F.col(f"{dim_alias}.Effective_From"), F.col(f"{dim_alias}.Effective_To")
    return (frm <= day) & (to.isNull() | (day < to))
