"""Structured Streaming jobs: counters and histories kept up to date while extracts arrive.

Every job reads its extract with ``readStream`` and handles each micro-batch
in ``foreachBatch``.  A batch's effects are written under its batch id, so a
batch that is run again after a failure replaces its own output instead of
adding to it; together with the stream checkpoint this gives each job
exactly-once results across restarts.
"""

from starcheck.streaming.jobs import (
    customer_feed_stream_scd2,
    daily_sales_by_country_stream,
    order_quality_stream,
    ship_status_stream,
)

__all__ = [
    "customer_feed_stream_scd2",
    "daily_sales_by_country_stream",
    "order_quality_stream",
    "ship_status_stream",
]
