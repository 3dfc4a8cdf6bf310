"""Pending orders from day to day, while dated shipment extracts arrive as a stream.

What an order's status was on a load day follows from the shipment rows loaded by then: it is
the status stated for the latest day.  So an order's statements, sorted by load day, give
the days on which it became pending and ceased to be: a plus and a minus.  Summed over
orders and added up over days, these are the backlog.

Spark's state store holds each order's distinct statements.  A batch gives new pluses and
minuses for the orders it touches, which replace their former ones, so late rows correct
earlier days and repeated rows change nothing.  Batches are written under their ids, and a
restart from the checkpoint goes on where the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcheck.operators import star
from starcheck.operators.scd2 import customer_dimension
from starcheck.plans.model import AS_OF, work_root
from starcheck.plans.warehouse import on_star
from starcheck.session import cut_lineage, new_run_id
from starcheck.sources.schemas import MONEY, SPEC_BY_NAME
from starcheck.sources.staging import read_all, table_path
from starcheck.streaming.jobs import read_stream, run_stream

CHANGES_SCHEMA = "Order_ID BIGINT, Load_Date DATE, change INT, batch_id BIGINT"


def statements(shipments: DataFrame) -> DataFrame:
    """Order_ID and what a shipment row says of its status: load day, day, rank and status.

    A row always says that its load day exists, with empty other fields.
    """
    said = lambda day, rank, status: F.struct(
        "Load_Date", day.alias("day"), F.lit(rank).alias("rank"), status.cast("string").alias("Status")
    )
    known = F.col("Order_ID").isNotNull()
    pending = F.when(known & F.col("Shipping_Date").isNotNull(), said(F.col("Shipping_Date"), 0, F.lit("Pending")))
    updated = known & (F.col("Status") != "Pending") & F.col("Status_Update_Date").isNotNull()
    update = F.when(updated, said(F.col("Status_Update_Date"), 1, F.col("Status")))
    seen = said(F.lit(None).cast("date"), 0, F.lit(None))
    return shipments.select("Order_ID", F.explode(F.array_compact(F.array(seen, pending, update))).alias("said"))


def status_changes(orders: DataFrame) -> DataFrame:
    """For orders with all their statements: 1 on load days when they become pending, -1 when they cease to be, else 0."""
    daily = orders.select("Order_ID", F.explode("said").alias("said")).groupBy("Order_ID", F.col("said.Load_Date").alias("Load_Date"))
    latest = daily.agg(F.max(F.struct("said.day", "said.rank", "said.Status")).alias("latest"))
    days = Window.partitionBy("Order_ID").orderBy("Load_Date")
    so_far = F.max("latest").over(days.rowsBetween(Window.unboundedPreceding, 0))
    pending = F.coalesce(so_far["Status"] == "Pending", F.lit(False)).cast("int")
    return latest.withColumn("pending", pending).select(
        "Order_ID", "Load_Date", (F.col("pending") - F.lag("pending", 1, 0).over(days)).alias("change")
    )


def backlog(changes: DataFrame, fact: DataFrame) -> DataFrame:
    """Pending orders and their amount for each load day and country, from the last changes of each order."""
    last = changes.groupBy(F.col("Order_ID").alias("_order")).agg(F.max("batch_id").alias("_last"))
    valid = changes.join(last, F.col("Order_ID").eqNullSafe(F.col("_order")) & (F.col("batch_id") == F.col("_last")))
    # Load days are as many as the calendar has, so they fit an array.
    days = changes.select("Load_Date").distinct().agg(F.array_sort(F.collect_list("Load_Date")).alias("days"))
    moved = (
        valid.where("change <> 0")
        .join(fact.select("Order_ID", "Country_ISO", "Amount"), "Order_ID")
        .groupBy("Country_ISO", "Load_Date")
        .agg(
            F.sum("change").alias("orders"),
            F.sum(F.col("change") * F.col("Amount").isNotNull().cast("int")).alias("priced"),
            F.sum(F.when(F.col("change") > 0, F.col("Amount")).otherwise(-F.col("Amount"))).alias("amount"),
        )
    )
    # Each change holds until the country's next one.
    order = Window.partitionBy("Country_ISO").orderBy("Load_Date")
    total = lambda c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
    held = moved.select("Country_ISO", "Load_Date", F.lead("Load_Date").over(order).alias("until"), *map(total, ("orders", "priced", "amount")))
    within = F.filter("days", lambda day: (day >= F.col("Load_Date")) & (F.col("until").isNull() | (day < F.col("until"))))
    every = held.where("orders > 0").join(days).withColumn("day", F.explode(within))
    amount = F.when(F.col("priced") > 0, F.coalesce("amount", F.lit(0))).cast(MONEY)
    return every.select(F.col("day").alias("Load_Date"), "Country_ISO", F.col("orders").alias("pending_orders"), amount.alias("pending_amount"))


def pending_backlog_stream(
    spark: SparkSession,
    source_dir: str,
    as_of=AS_OF,
    source_path: str | None = None,
    state_dir: str | None = None,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all shipment extracts that have arrived; the backlog of every load day so far."""
    state = (state_dir or f"{work_root(spark, work_dir)}/streams/backlog/{new_run_id()}").rstrip("/")
    t = read_all(spark, source_dir, ["stg_order", "stg_customer", "customer_feed"])
    no_status = spark.createDataFrame([], SPEC_BY_NAME["dim_ship_status"].struct())
    orders = star.resolve_orders(t["stg_order"], customer_dimension(t["customer_feed"], as_of), t["stg_customer"], no_status)

    def handle(batch: DataFrame, batch_id: int) -> None:
        status_changes(batch).write.mode("overwrite").parquet(f"{state}/changes/batch_id={batch_id}")

    source = source_path or table_path(source_dir, "stg_shipping_history")
    rows = statements(read_stream(spark, source, "stg_shipping_history", max_files_per_trigger))
    held = rows.groupBy("Order_ID").agg(F.collect_set("said").alias("said"))
    run_stream(held, handle, f"{state}/_checkpoint", mode="update")
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{state}/changes")
    return backlog(changes, cut_lineage(star.fact_from_resolved(orders)))


BACKLOG_SQL = on_star(""", said AS (
    SELECT Order_ID, Load_Date, Shipping_Date AS day, 0 AS rank, 'Pending' AS Status FROM stg_shipping_history
    WHERE Order_ID IS NOT NULL AND Shipping_Date IS NOT NULL
    UNION ALL SELECT Order_ID, Load_Date, Status_Update_Date, 1, Status FROM stg_shipping_history
    WHERE Order_ID IS NOT NULL AND Status_Update_Date IS NOT NULL AND Status <> 'Pending'),
latest AS (SELECT Order_ID, Load_Date, max({'day': day, 'rank': rank, 'status': Status}) AS said FROM said GROUP BY ALL),
spans AS (SELECT Order_ID, Load_Date, lead(Load_Date) OVER w AS until, (max(said) OVER w).status AS Status FROM latest
    WINDOW w AS (PARTITION BY Order_ID ORDER BY Load_Date)),
days AS (SELECT DISTINCT Load_Date AS L FROM stg_shipping_history)
SELECT L AS Load_Date, f.Country_ISO, count(*) AS pending_orders, sum(f.Amount)::DECIMAL(38,9) AS pending_amount
FROM spans s JOIN fact_sales f ON s.Order_ID = f.Order_ID JOIN days ON L >= s.Load_Date AND (until IS NULL OR L < until)
WHERE s.Status = 'Pending' GROUP BY ALL""")
