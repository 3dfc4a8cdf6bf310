"""The sales configuration: rule suite, default clocks and the shared work folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starcheck.operators.rules import Complete, InRange, InSet, LinkedThrough, NotFuture, References, Unique
from starcheck.operators.suite import TableChecks
from starcheck.session import shared_dir

# Default clocks and cut-offs.  Jobs take them as arguments so that a run is
# reproducible; these values suit extracts of orders from 2019 to 2024.
RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)
AS_OF = dt.date(2025, 1, 1)
AUDIT_DATE = dt.date(2026, 1, 1)
CUT1 = dt.date(2023, 12, 31)
CUT2 = dt.date(2024, 6, 30)
LOAD_CUTS = (CUT1, CUT2, dt.date(2024, 12, 31))
SNAPSHOT_DATE = dt.date(2022, 12, 31)
SNAPSHOT_LOAD_DATE = dt.date(2025, 1, 6)
FROM_MONTH = dt.date(2023, 1, 1)
TO_MONTH = dt.date(2023, 12, 1)
LATE_DAYS = 30

# Status values the shipping domain rule accepts, compared exactly.
SHIP_STATUSES = ("Pending", "Delivered")


def customer_checks() -> TableChecks:
    return TableChecks(
        "Customer",
        "stg_customer",
        (
            Complete(("Customer_ID", "First", "Last", "Age")),
            Unique(("Customer_ID",)),
            InRange("Age", ge=0, le=120),
        ),
    )


def order_checks() -> TableChecks:
    return TableChecks(
        "Order",
        "stg_order",
        (
            Complete(("Order_ID", "Customer_ID", "Amount")),
            References(("Customer_ID",), "stg_customer", ("Customer_ID",)),
            Unique(("Order_ID",)),
            InRange("Amount", gt=0),
        ),
    )


def shipping_checks() -> TableChecks:
    return TableChecks(
        "Shipping",
        "stg_shipping",
        (
            Complete(("Shipping_ID", "Customer_ID", "Status")),
            InSet("Status", SHIP_STATUSES),
            References(("Customer_ID",), "stg_customer", ("Customer_ID",)),
            Unique(("Shipping_ID",)),
            LinkedThrough("Customer_ID", "stg_order", "Order_ID"),
        ),
    )


def future_date_rules(run_ts) -> dict[str, NotFuture]:
    """The opt-in future-date rule of each extract."""
    return {
        "Customer": NotFuture(("Date_of_Birth",), run_ts),
        "Order": NotFuture(("Order_Date",), run_ts),
        "Shipping": NotFuture(("Shipping_Date", "Status_Update_Date"), run_ts),
    }


def sales_suite(run_ts=RUN_TS, future_dates: bool = False) -> tuple[TableChecks, ...]:
    """The twelve rules of the quality run; with ``future_dates`` also the date rule."""
    suite = (customer_checks(), order_checks(), shipping_checks())
    if not future_dates:
        return suite
    extra = future_date_rules(run_ts)
    return tuple(TableChecks(tc.label, tc.table, tc.rules + (extra[tc.label],)) for tc in suite)


def work_root(spark: SparkSession, work_dir: str | None = None) -> str:
    """Where jobs write their tables: ``work_dir`` if given, else under the shared folder."""
    return (work_dir or f"{shared_dir(spark)}/starcheck").rstrip("/")
