"""Reading under declared schemas, and writing tables readers only see whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starcheck.plans import ingest
from starcheck.sources.schemas import RAW_SCHEMAS, SPEC_BY_NAME
from starcheck.sources.sinks import Warehouse
from starcheck.sources.staging import SchemaDriftError, read_staging
from tests.conftest import data_dir


def test_missing_column_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "orders")
    spark.read.parquet(f"{data_dir('sf0.001')}/stg_order.parquet").drop("Amount").write.parquet(path)
    with pytest.raises(SchemaDriftError):
        read_staging(spark, path, RAW_SCHEMAS["stg_order"])


def test_incompatible_type_fails_the_read(spark, tmp_path):
    path = str(tmp_path / "orders")
    src = spark.read.parquet(f"{data_dir('sf0.001')}/stg_order.parquet")
    src.withColumn("Order_Date", F.lit(True)).write.parquet(path)
    with pytest.raises(SchemaDriftError):
        read_staging(spark, path, RAW_SCHEMAS["stg_order"])


def test_text_sources_are_cast_and_fail_on_bad_values(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("Order_ID,Product_ID,Quantity\n1,10001,2\n,10002,\n")
    rows = read_staging(spark, str(good), RAW_SCHEMAS["stg_order_line"], "csv", {"header": "true"}).collect()
    assert [tuple(r) for r in rows] == [(1, 10001, 2), (None, 10002, None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("Order_ID,Product_ID,Quantity\n1,ten,2\n")
    with pytest.raises(Exception):
        read_staging(spark, str(bad), RAW_SCHEMAS["stg_order_line"], "csv", {"header": "true"}).collect()


def test_ingest_lands_every_table_unchanged(spark, work_dir):
    source = data_dir("odd")
    counts = {r.table_name: r.row_count for r in ingest.staging_ingest(spark, source, work_dir=work_dir).collect()}
    landed = ingest.read_landed(spark, work_dir)
    for name, df in landed.items():
        original = spark.read.parquet(f"{source}/{name}.parquet")
        assert counts[name] == original.count()
        assert df.exceptAll(original.select(*df.columns)).count() == 0
        assert original.select(*df.columns).exceptAll(df).count() == 0


def test_not_null_columns_are_refused(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(None, 1, "A", None, dt.date(2020, 1, 1), None, True)]
    df = spark.createDataFrame(rows, SPEC_BY_NAME["dim_product"].struct())
    with pytest.raises(Exception, match="NOT NULL"):
        wh.write(df, "dim_product", "r1", spec=SPEC_BY_NAME["dim_product"])
    assert "dim_product" not in wh.published()


def test_round_trip_keeps_types_and_layout(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spec = SPEC_BY_NAME["dim_product"]
    rows = [(1000143829, 10001, "A", None, dt.date(2020, 1, 1), None, True)]
    df = spark.createDataFrame(rows, spec.struct())
    path, n = wh.write(df, "dim_product", "r1", spec=spec)
    back = wh.read_path(path, spec)
    assert back.schema == spec.struct() or [f.dataType for f in back.schema] == [f.dataType for f in spec.struct()]
    assert [tuple(r) for r in back.collect()] == rows and n == 1
    assert (tmp_path / "wh" / "dim_product" / "build=r1" / "Effective_From_month=2020-01-01").exists()
