"""A night that stops and starts again logs its quality run once."""

import pytest

from starcheck.plans import nightly, quality
from tests.conftest import data_dir


def test_a_night_stopped_after_the_log_write_leaves_one_row_a_table(spark, work_dir, monkeypatch):
    monkeypatch.setattr(nightly, "STAGES", ("quality",))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(nightly.Warehouse, "write", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.nightly_run(spark, data_dir("sf0.001"), work_dir=work_dir)
    log = lambda: sorted(r.table_name for r in spark.read.parquet(f"{work_dir}/quality_log").collect())
    once = log()
    assert len(once) == 3
    nightly.nightly_run(spark, data_dir("sf0.001"), work_dir=work_dir)
    assert log() == once


def test_the_log_grows_by_each_run_or_is_replaced(spark, work_dir):
    path = f"{work_dir}/log"
    for mode, rows in (("append", 3), ("append", 6), ("overwrite", 3)):
        assert quality.quality_run(spark, data_dir("sf0.001"), log_path=path, mode=mode).count() == 3
        assert spark.read.parquet(path).count() == rows
