"""starcheck: data-quality checks and a Type-2 star schema for sales data, built on Spark.

The library turns raw sales extracts (customers, orders with their lines,
shipments, dated change feeds and a country list) into a checked dimensional
warehouse.  Every operator is a function from DataFrames to a lazy DataFrame;
only the write jobs in :mod:`starcheck.sources.sinks` and the plans in
:mod:`starcheck.plans` start Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
