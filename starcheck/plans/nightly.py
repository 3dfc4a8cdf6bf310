"""The nightly run: every stage in order, restartable from the last finished stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.plans import ingest, profiling, quality, warehouse
from starcheck.plans.model import AS_OF, AUDIT_DATE, RUN_TS, work_root
from starcheck.sources.sinks import Warehouse

STAGES = ("ingest", "profile", "quality", "warehouse", "acceptance", "reports")


def nightly_run(
    spark: SparkSession,
    source_dir: str,
    run_ts=RUN_TS,
    as_of=AS_OF,
    audit_date=AUDIT_DATE,
    run_id: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest, profile, quality run, warehouse load, acceptance checks and report refresh, in order.

    Each finished stage writes its result table and records itself in the run's
    manifest.  Started again with the same ``run_id`` (by default derived from
    the inputs and clocks), the run skips the stages already recorded and
    resumes with the first unfinished one.  Returns one row per stage with
    the rows of its result and whether this invocation ran it.
    """
    root = work_root(spark, work_dir)
    run_id = run_id or warehouse.input_fingerprint(spark, source_dir, "nightly", run_ts, as_of, audit_date)
    runs = Warehouse(spark, f"{root}/nightly/{run_id}")
    work = f"{root}/nightly/{run_id}/work"
    steps = {
        "ingest": lambda: ingest.staging_ingest(spark, source_dir, work_dir=work, run_id=run_id),
        "profile": lambda: profiling.staging_profile(spark, source_dir),
        "quality": lambda: quality.quality_run(spark, source_dir, run_ts, log_path=f"{root}/quality_log", run_id=run_id),
        "warehouse": lambda: warehouse.warehouse_build(spark, source_dir, as_of, work_dir=work),
        "acceptance": lambda: warehouse.warehouse_acceptance(spark, source_dir, as_of, audit_date, work),
        "reports": lambda: warehouse.report_refresh(spark, source_dir, as_of, work_dir=work),
    }
    rows = []
    for stage in STAGES:
        done = runs.published(run_id)
        if stage in done:
            rows.append((stage, int(done[stage][1]), False))
            continue
        path, n = runs.write(steps[stage](), stage, run_id)
        runs.publish(run_id, {stage: (path, n)})
        rows.append((stage, int(n), True))
    return spark.createDataFrame(rows, "stage STRING, row_count BIGINT, ran BOOLEAN").withColumn(
        "run_id", F.lit(run_id)
    )
