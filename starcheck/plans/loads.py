"""One star kept over successive loads, each with the rows that arrived since the last.

A load rebuilds the history of the customers, products and orders it brings rows for, and
resolves again only the orders and lines that depend on them.  Applied rows are kept, since
a late row can change versions that earlier rows opened.  After each load the tables equal a
full build from all rows so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.operators import star
from starcheck.operators.scd2 import customer_dimension, product_dimension, ship_status_dimension
from starcheck.plans.model import AS_OF, LOAD_CUTS, work_root
from starcheck.plans.warehouse import STAR_SOURCES, STAR_TABLES, input_fingerprint, spec_of
from starcheck.session import cut_lineage
from starcheck.sources.changes import ChangedTables
from starcheck.sources.schemas import BIGINT, STRING, raw_schema, schema
from starcheck.sources.sinks import Warehouse
from starcheck.sources.staging import read_all

KEYS = {"dim_country": "Country_ISO", "dim_product": "Product_ID", "dim_customer": "Customer_ID"}
KEYS |= {table: "Order_ID" for table in STAR_TABLES if table not in KEYS}
ARRIVING = {"customer_feed": "Customer_ID", "product_feed": "Product_ID", "stg_shipping_history": "Order_ID"}
LOG_SCHEMA = schema(("load_no", BIGINT), ("table_name", STRING), ("row_count", BIGINT), ("rows_added", BIGINT), ("rows_removed", BIGINT))


def open_star(spark: SparkSession, root: str) -> ChangedTables:
    """The star kept under ``root``, with the rows applied to it and the log of its loads."""
    schemas = {table: spec_of(table).struct() for table in STAR_TABLES} | {table: raw_schema(table) for table in ARRIVING}
    return ChangedTables(Warehouse(spark, root), KEYS, schemas | {"load_log": LOG_SCHEMA})


def apply_load(kept: ChangedTables, static: dict[str, DataFrame], arrived: dict[str, DataFrame], as_of) -> None:
    """Apply the next load: the rows of both feeds and of the shipment history that arrived since the last one."""
    load, spark = kept.finished + 1, kept.wh.spark
    before = kept.wh.spark.createDataFrame([], LOG_SCHEMA)
    if load > 1:
        before = spark.read.schema(LOG_SCHEMA).parquet(kept.paths["load_log", load - 1])
    counts = {r.table_name: r.row_count for r in before.collect()}
    held = {table: kept.keep(table, load, rows) for table, rows in arrived.items()}
    moved: dict[str, tuple[int, int]] = dict.fromkeys(STAR_TABLES, (0, 0))

    def change(table: str, rows: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        keys, *moved[table] = kept.change(table, load, rows, touched)
        return keys

    builds = {
        "customer_feed": ("dim_customer", lambda feed: customer_dimension(feed, as_of)),
        "product_feed": ("dim_product", product_dimension),
        "stg_shipping_history": ("dim_ship_status", ship_status_dimension),
    }
    orders, lines = static["stg_order"], static["stg_order_line"]
    if load == 1:
        # Later tables are built from the written ones, so that none is computed twice.
        change("dim_country", star.dim_country(static["country_ref"]))
        for feed, (table, build) in builds.items():
            change(table, build(held[feed]))
        status = kept.read("dim_ship_status")
        resolved = cut_lineage(star.resolve_orders(orders, kept.read("dim_customer"), static["stg_customer"], status))
        change("fact_sales", star.fact_from_resolved(resolved))
        change("fact_sales_rejects", star.fact_rejects_from_resolved(orders, resolved))
        resolved = cut_lineage(star.resolve_lines(lines, kept.read("fact_sales"), kept.read("dim_product")))
        change("bridge_order_product", star.bridge_from_resolved(resolved))
        change("bridge_rejects", star.bridge_rejects_from_resolved(resolved))
    else:
        changed = {}
        for feed, (table, build) in builds.items():
            key = ARRIVING[feed]
            touched = cut_lineage(arrived[feed].where(F.col(key).isNotNull()).select(key).distinct())
            rebuilt = cut_lineage(build(held[feed].join(touched, key, "left_semi")))
            changed[table] = change(table, rebuilt, touched)
        # Orders of changed customers may find another version, orders with changed shipments another status.
        bought = orders.join(changed["dim_customer"], "Customer_ID", "left_semi").select("Order_ID")
        again = cut_lineage(bought.unionByName(changed["dim_ship_status"]).where("Order_ID IS NOT NULL").distinct())
        orders = cut_lineage(orders.join(again, "Order_ID", "left_semi"))
        status = kept.read("dim_ship_status").join(again, "Order_ID", "left_semi")
        resolved = cut_lineage(star.resolve_orders(orders, kept.read("dim_customer"), static["stg_customer"], status))
        change("fact_sales", star.fact_from_resolved(resolved), again)
        # An order enters or leaves the fact exactly when its rejected rows change.
        entered = change("fact_sales_rejects", star.fact_rejects_from_resolved(orders, resolved), again)
        bought = lines.join(changed["dim_product"], "Product_ID", "left_semi").select("Order_ID")
        again = cut_lineage(bought.unionByName(entered).where("Order_ID IS NOT NULL").distinct())
        lines = lines.join(again, "Order_ID", "left_semi")
        fact = kept.read("fact_sales").join(again, "Order_ID", "left_semi")
        resolved = cut_lineage(star.resolve_lines(lines, fact, kept.read("dim_product")))
        change("bridge_order_product", star.bridge_from_resolved(resolved), again)
        change("bridge_rejects", star.bridge_rejects_from_resolved(resolved), again)
    log = [(load, table, counts.get(table, 0) + added - removed, added, removed) for table, (added, removed) in moved.items()]
    kept.keep("load_log", load, spark.createDataFrame(log, LOG_SCHEMA).coalesce(1))
    kept.publish(load)


def warehouse_load_series(
    spark: SparkSession, source_dir: str, as_of=AS_OF, cuts=LOAD_CUTS, work_dir: str | None = None
) -> DataFrame:
    """Load the star up to each load day in ``cuts`` and then to the end; what each load changed, table by table.

    Started again, the series goes on after its last finished load.
    """
    sources = [*(t for t in STAR_SOURCES if t != "stg_shipping"), "stg_shipping_history"]
    run_id = input_fingerprint(spark, source_dir, "series", as_of, tuple(cuts), tables=sources)
    kept = open_star(spark, f"{work_root(spark, work_dir)}/series/{run_id}")
    static = read_all(spark, source_dir, sources)
    for after, until in list(zip([None, *cuts], [*cuts, None], strict=True))[kept.finished :]:
        arrived = {table: static[table] for table in ARRIVING}
        if after is not None:
            arrived = {table: rows.where(F.col("Load_Date") > F.lit(after)) for table, rows in arrived.items()}
        if until is not None:
            arrived = {table: rows.where(F.col("Load_Date") <= F.lit(until)) for table, rows in arrived.items()}
        apply_load(kept, static, arrived, as_of)
    logs = [path for (table, _), path in kept.paths.items() if table == "load_log"]
    return spark.read.schema(LOG_SCHEMA).parquet(*logs)
