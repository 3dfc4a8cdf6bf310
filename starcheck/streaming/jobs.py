"""Streaming jobs over the sales extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcheck.operators.rules import COUNTERS, verdict
from starcheck.operators.scd2 import customer_dimension, ship_status_dimension
from starcheck.operators.star import customer_country
from starcheck.plans.model import AS_OF, work_root
from starcheck.session import new_run_id
from starcheck.sources.schemas import RAW_SCHEMAS, SPEC_BY_NAME, raw_schema
from starcheck.sources.sinks import Warehouse
from starcheck.sources.staging import read_raw, table_path


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams every file that lands in it; a single file is matched by a one-name glob."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files under its declared schema; new files are picked up as they land."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def run_stream(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available, batch by batch, then stop; progress is kept in ``checkpoint``."""
    query = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def _state_root(spark, name: str, work_dir, state_dir):
    return (state_dir or f"{work_root(spark, work_dir)}/streams/{name}/{new_run_id()}").rstrip("/")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's output under its id, replacing what an earlier attempt of the same batch wrote."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# -- order quality counters --------------------------------------------------------
def order_quality_stream(
    spark: SparkSession,
    source_dir: str,
    source_path: str | None = None,
    state_dir: str | None = None,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Order row of the quality log, kept up to date while orders arrive as a stream.

    Per batch, the row counters and the rows per Order_ID are aggregated and
    written under the batch id; the counters are the sums over batches and an
    Order_ID counts toward uniqueness once its rows over all batches reach two.
    """
    state = _state_root(spark, "order_quality", work_dir, state_dir)
    known = read_raw(spark, source_dir, "stg_customer").where(F.col("Customer_ID").isNotNull()).select(
        "Customer_ID"
    ).distinct().withColumn("_known", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.join(known, "Customer_ID", "left")
        counters = flagged.agg(
            F.count_if(F.col("Order_ID").isNull() | F.col("Customer_ID").isNull() | F.col("Amount").isNull()).alias(
                "completeness_errors"
            ),
            F.count_if(F.col("_known").isNull()).alias("referential_errors"),
            F.count_if(F.col("Amount") <= 0).alias("range_errors"),
        )
        _write_batch(counters, f"{state}/counters", batch_id)
        _write_batch(batch.groupBy("Order_ID").count(), f"{state}/keys", batch_id)

    src = source_path or table_path(source_dir, "stg_order")
    run_stream(read_stream(spark, src, "stg_order", max_files_per_trigger), handle, f"{state}/_checkpoint")
    return order_quality_result(spark, state)


def order_quality_result(spark: SparkSession, state: str) -> DataFrame:
    """The current counters of an order-quality stream from its state folder."""
    counters = spark.read.schema(
        "completeness_errors BIGINT, referential_errors BIGINT, range_errors BIGINT, batch_id BIGINT"
    ).parquet(f"{state}/counters")
    keys = spark.read.schema("Order_ID BIGINT, count BIGINT, batch_id BIGINT").parquet(f"{state}/keys")
    repeated = keys.groupBy("Order_ID").agg(F.sum("count").alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("uniqueness_errors"), F.lit(1).alias("_k")
    )
    totals = counters.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("completeness_errors", "referential_errors", "range_errors")],
        F.lit(1).alias("_k"),
    )
    row = totals.join(repeated, "_k")
    cols = {c: F.lit(0).cast("bigint") for c in COUNTERS}
    cols.update({c: F.col(c).cast("bigint") for c in ("completeness_errors", "referential_errors", "range_errors", "uniqueness_errors")})
    out = row.select(F.lit("Order").alias("table_name"), *[cols[c].alias(c) for c in COUNTERS])
    return out.withColumn("overall_result", verdict(COUNTERS))


# -- histories ---------------------------------------------------------------------
RETAINED_BUCKETS = 64
ROWS_IN_TASK = 500_000


def _history_stream(spark, source_dir, table, key, build, spec_name, name, source_path, state_dir, work_dir, mft):
    """Maintain a history dimension from a stream of feed rows, rebuilding only the keys each batch touches.

    Feed rows are retained by key-hash bucket and batch id.  A batch first retains its own
    rows and then reads back only the buckets its keys fall in, rebuilds the touched keys
    from all their rows, and writes just those keys' versions as its delta.  The dimension
    is, per key, the versions of the latest delta holding that key.  A batch run again after
    a failure replaces its own delta and retained rows, so nothing is applied twice.

    A stream's partitions aren't adapted to the data while it runs, so each batch sets their
    number by its rows: a task's memory stays the same however much arrives at once.
    """
    state = _state_root(spark, name, work_dir, state_dir)
    spec = SPEC_BY_NAME[spec_name]
    fields = RAW_SCHEMAS[table].fields
    held_schema = T.StructType([*fields, T.StructField("_bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])
    retained_path, deltas_path = f"{state}/retained", f"{state}/deltas"
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(RETAINED_BUCKETS))
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(*[f.name for f in fields], bucket.alias("_bucket"), F.lit(batch_id).alias("batch_id")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("_bucket", "batch_id").parquet(retained_path)
        session = batch.sparkSession
        held = session.read.schema(held_schema).parquet(retained_path)
        own = held.where(F.col("batch_id") == batch_id)
        # The touched buckets: at most RETAINED_BUCKETS values reach the driver.
        touched = [r._bucket for r in own.select("_bucket").distinct().collect()]
        rows = held.where(F.col("_bucket").isin(touched))
        session.conf.set("spark.sql.shuffle.partitions", max(least, rows.count() // ROWS_IN_TASK + 1))
        if rows.where(F.col("batch_id") != batch_id).take(1):
            rows = rows.join(own.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_semi")
        rows = rows.select(*[f.name for f in fields])
        build(rows).write.mode("overwrite").parquet(f"{deltas_path}/batch_id={batch_id}")

    src = source_path or table_path(source_dir, table)
    run_stream(read_stream(spark, src, table, mft), handle, f"{state}/_checkpoint")
    return current_history(spark, deltas_path, key, spec)


def current_history(spark: SparkSession, deltas_path: str, key: str, spec) -> DataFrame:
    """The dimension a history stream maintains: per key, the versions of its latest delta."""
    columns = spec.column_names()
    if not Warehouse(spark, deltas_path).exists(deltas_path):
        return spark.createDataFrame([], spec.struct())
    held = spark.read.parquet(deltas_path)
    if len(held.select("batch_id").distinct().take(2)) > 1:
        latest = held.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        held = held.join(latest, [key, "batch_id"], "left_semi")
    return held.select(
        *[F.col(f.name).cast(f.dataType) for f in spec.struct().fields]
    ).select(*columns)


def ship_status_stream(
    spark: SparkSession,
    source_dir: str,
    source_path: str | None = None,
    state_dir: str | None = None,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The shipping-status history, maintained while shipment rows arrive in any order.

    A late or out-of-order update is never dropped: the orders a batch
    touches are rebuilt from all their retained shipment rows.
    """
    return _history_stream(
        spark, source_dir, "stg_shipping", "Order_ID", ship_status_dimension, "dim_ship_status", "ship_status",
        source_path, state_dir, work_dir, max_files_per_trigger,
    )


def customer_feed_stream_scd2(
    spark: SparkSession,
    source_dir: str,
    as_of=AS_OF,
    source_path: str | None = None,
    state_dir: str | None = None,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Type-2 customer dimension, maintained while the change feed arrives, late rows included."""
    return _history_stream(
        spark, source_dir, "customer_feed", "Customer_ID", lambda f: customer_dimension(f, as_of), "dim_customer",
        "customer_feed", source_path, state_dir, work_dir, max_files_per_trigger,
    )


# -- daily sales ---------------------------------------------------------------------
def daily_sales_by_country_stream(
    spark: SparkSession,
    source_dir: str,
    source_path: str | None = None,
    state_dir: str | None = None,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily order counts and amounts per country, updated as orders arrive, late rows included.

    Each batch's rows are kept, folded by order month and batch id.  The
    months a batch touches are then aggregated again from their kept rows,
    with exact repeats counted once however far apart they arrived, and
    written over their previous figures; other months are not touched.
    """
    state = _state_root(spark, "daily_sales", work_dir, state_dir)
    countries = customer_country(read_raw(spark, source_dir, "stg_customer"))
    rows_path, days_path = f"{state}/rows", f"{state}/days"
    order_cols = RAW_SCHEMAS["stg_order"].fieldNames()
    month = F.trunc(F.to_date("Order_Date"), "month")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("Order_ID").isNotNull() & F.col("Order_Date").isNotNull()).withColumn(
            "order_month", month
        )
        valid.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("order_month", "batch_id").parquet(rows_path)
        # The months touched: at most one per calendar month, a bounded list.
        touched = [r.order_month for r in valid.select("order_month").distinct().collect()]
        if not touched:
            return
        kept = spark.read.parquet(rows_path).where(F.col("order_month").isin(touched))
        distinct = kept.select(*order_cols, "order_month").distinct()
        daily = (
            distinct.join(countries, "Customer_ID", "left")
            .groupBy("order_month", F.to_date("Order_Date").alias("order_day"), "Country_ISO")
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_rows"), F.sum("Amount").alias("amount"))
        )
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(
            days_path
        )

    src = source_path or table_path(source_dir, "stg_order")
    run_stream(read_stream(spark, src, "stg_order", max_files_per_trigger), handle, f"{state}/_checkpoint")
    schema = "order_day DATE, Country_ISO STRING, order_rows BIGINT, amount DECIMAL(38,9), order_month DATE"
    # Makes the folder if no order has been valid yet.
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("order_month").parquet(days_path)
    return spark.read.schema(schema).parquet(days_path).select("order_day", "Country_ISO", "order_rows", "amount")
