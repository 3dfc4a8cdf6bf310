"""Type-2 history: versioning rules, surrogate keys, late batches and replays."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcheck.functions.columns import surrogate_key, under_age
from starcheck.operators.scd2 import apply_batch, build_scd2, ship_status_dimension
from starcheck.sources.schemas import RAW_SCHEMAS

FEED = "Customer_ID BIGINT, Last_Name STRING, Effective_Date DATE, Seq BIGINT, Load_Date DATE"


def d(m, day=1, y=2020):
    return dt.date(y, m, day)


def versions(spark, rows):
    feed = spark.createDataFrame(rows, FEED)
    out = build_scd2(feed, "Customer_ID", ["Last_Name"], "SK").orderBy("Effective_From").collect()
    return [(r.Last_Name, r.Effective_From, r.Effective_To, r.Is_Current) for r in out]


def test_unchanged_repeat_opens_no_version(spark):
    assert versions(spark, [(1, "A", d(1), 1, d(1)), (1, "A", d(3), 2, d(3))]) == [("A", d(1), None, True)]


def test_late_change_splits_a_version(spark):
    rows = [(1, "A", d(1), 1, d(1)), (1, "A", d(3), 2, d(3)), (1, "B", d(2), 3, d(4))]
    assert versions(spark, rows) == [("A", d(1), d(2), False), ("B", d(2), d(3), False), ("A", d(3), None, True)]


def test_greatest_sequence_wins_a_day(spark):
    assert versions(spark, [(1, "A", d(1), 1, d(1)), (1, "B", d(1), 2, d(1))]) == [("B", d(1), None, True)]


def test_null_attributes_compare_equal(spark):
    rows = [(1, None, d(1), 1, d(1)), (1, None, d(2), 2, d(2)), (1, "A", d(3), 3, d(3))]
    assert versions(spark, rows) == [(None, d(1), d(3), False), ("A", d(3), None, True)]


def test_null_key_or_date_is_dropped(spark):
    rows = [(None, "A", d(1), 1, d(1)), (1, "A", None, 2, d(1)), (1, "B", d(2), 3, d(2))]
    assert versions(spark, rows) == [("B", d(2), None, True)]


def test_surrogate_keys_count_days_before_and_after_the_usual_range(spark):
    rows = spark.createDataFrame([(5, dt.date(1899, 12, 31)), (5, dt.date(2150, 1, 1)), (-1, dt.date(1900, 1, 1))], "key long, day date")
    assert [r[0] for r in rows.select(surrogate_key("key", "day")).collect()] == [499_999, 591_311, -100_000]


def test_surrogate_key_is_key_times_factor_plus_days(spark):
    row = spark.range(1).select(surrogate_key(F.lit(1), F.lit(dt.date(2020, 1, 1))).alias("sk")).first()
    assert row.sk == 143829


def test_under_30_flag_uses_calendar_years(spark):
    rows = [(dt.date(1996, 1, 1),), (dt.date(1995, 12, 31),), (dt.date(2000, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "DOB DATE").select(under_age(F.col("DOB"), dt.date(2025, 1, 1)).alias("f"))
    assert [r.f for r in df.collect()] == [True, False, True, None]


def test_ship_status_statements(spark):
    rows = [
        (1, "Pending", 7, 50, d(1), d(1)),
        (2, "Delivered", 7, 50, d(1), d(5)),
        (3, "Delivered", 7, 50, d(1), d(5)),
        (4, "pending", 7, 51, d(2), d(2)),
        (5, "Lost", 7, 52, None, d(3)),
    ]
    ship = spark.createDataFrame(rows, RAW_SCHEMAS["stg_shipping"])
    out = ship_status_dimension(ship).orderBy("Order_ID", "Effective_From").collect()
    got = [(r.Order_ID, r.Status, r.Effective_From, r.Effective_To) for r in out]
    # A status statement outranks 'Pending' on the same day; case counts.
    assert got == [(50, "Pending", d(1), d(5)), (50, "Delivered", d(5), None), (51, "pending", d(2), None), (52, "Lost", d(3), None)]


feed_rows = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.sampled_from(["A", "B", None]),
        st.integers(1, 6),
        st.integers(1, 5),
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=8, deadline=None)
@given(feed_rows, st.integers(1, 5))
def test_incremental_apply_equals_rebuild(spark, rows, cut):
    # Sequence numbers are unique per row, as the feeds promise.
    data = [(k, name, d(1, day), seq, d(2, load)) for seq, (k, name, day, load) in enumerate(rows)]
    feed = spark.createDataFrame(data, FEED)
    def build(f):
        return build_scd2(f, "Customer_ID", ["Last_Name"], "SK")

    before = feed.where(F.col("Load_Date") <= F.lit(d(2, cut)))
    batch = feed.where(F.col("Load_Date") > F.lit(d(2, cut)))
    applied = apply_batch(build(before), before, batch, "Customer_ID", build)
    twice = apply_batch(applied, before.unionByName(batch), batch, "Customer_ID", build)
    expected = sorted(build(feed).collect())
    assert sorted(applied.collect()) == expected
    assert sorted(twice.collect()) == expected
