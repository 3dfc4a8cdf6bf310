"""The backlog of pending orders against reference SQL, however the extracts arrive."""

from pyspark.sql import functions as F

from starcheck.streaming import backlog
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir


def test_backlog_equals_reference_sql(spark, work_dir):
    source = data_dir("odd")
    found = backlog.pending_backlog_stream(spark, source, work_dir=work_dir)
    message = diff(spark_rows(found), duck_rows(backlog.BACKLOG_SQL, source))
    assert not message, message


def test_late_and_repeated_rows_correct_earlier_days_after_a_restart(spark, work_dir):
    source, landing = data_dir("odd"), f"{work_dir}/landing"
    rows = spark.read.parquet(f"{source}/stg_shipping_history.parquet")
    part = F.pmod(F.xxhash64("Shipping_ID", "Load_Date"), F.lit(3))
    for k in (2, 0):  # in no order of load days
        rows.where(part == k).coalesce(1).write.mode("append").parquet(landing)
    run = lambda: backlog.pending_backlog_stream(
        spark, source, source_path=landing, state_dir=f"{work_dir}/state", max_files_per_trigger=1
    )
    early = spark_rows(run())
    rows.where((part == 1) | (part == 0) | part.isNull()).coalesce(1).write.mode("append").parquet(landing)
    whole = duck_rows(backlog.BACKLOG_SQL, source)
    assert diff(early, whole)
    message = diff(spark_rows(run()), whole)
    assert not message, message
