"""Jobs without reference SQL: restarts, intake numbering, report sets and partitioning independence."""

from pyspark.sql import functions as F

from starcheck.plans import nightly, quality
from starcheck.sources.staging import read_raw
from tests.compare import diff
from tests.conftest import data_dir


def test_nightly_run_resumes_after_the_last_finished_stage(spark, work_dir):
    source = data_dir("odd")
    first = {r.stage: r for r in nightly.nightly_run(spark, source, run_id="night-1", work_dir=work_dir).collect()}
    assert list(first) == list(nightly.STAGES) and all(r.ran for r in first.values())
    again = {r.stage: r for r in nightly.nightly_run(spark, source, run_id="night-1", work_dir=work_dir).collect()}
    assert not any(r.ran for r in again.values())
    assert {s: r.row_count for s, r in again.items()} == {s: r.row_count for s, r in first.items()}


def test_quarantine_and_clean_rows_make_up_the_extract(spark, work_dir):
    from starcheck.sources.sinks import Warehouse

    source = data_dir("odd")
    for job, table in (
        (quality.customer_quarantine, "stg_customer"),
        (quality.shipping_quarantine, "stg_shipping"),
    ):
        quarantined = job(spark, source, work_dir=work_dir)
        wh = Warehouse(spark, f"{work_dir}/quarantine")
        clean_path = wh.published()[f"{table}_clean"][0]
        original = read_raw(spark, source, table)
        clean = spark.read.schema(original.schema).parquet(clean_path)
        together = quarantined.drop("failed_rules").unionByName(clean)
        assert together.exceptAll(original).count() == 0
        assert original.exceptAll(together).count() == 0
        assert quarantined.where(F.size("failed_rules") == 0).count() == 0
