"""The release of sound rows keeps its promises: it passes the quality run and releasing again changes nothing."""

from starcheck.plans.quality import quality_log_rows
from starcheck.plans.release import staging_release
from starcheck.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir

LABELS = {"Customer": "stg_customer", "Order": "stg_order", "Shipping": "stg_shipping"}


def test_released_rows_pass_the_quality_run_and_are_released_again(spark, tmp_path):
    released = staging_release(spark, data_dir("odd"), work_dir=str(tmp_path / "first"))
    for label, table in LABELS.items():
        rows = released.where(released.table_name == label).select(*RAW_SCHEMAS[table].names)
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert {r.overall_result for r in quality_log_rows(spark, str(tmp_path)).collect()} == {"PASS"}
    again = staging_release(spark, str(tmp_path), work_dir=str(tmp_path / "second"))
    assert again.count() == released.count() > 0
    assert again.exceptAll(released).isEmpty()
    log = spark.read.parquet(str(tmp_path / "first" / "release_log"))
    assert [r.overall_result for r in log.collect()] == ["PASS"] * 3
