"""Jobs over a folder of raw sales extracts.

Each job takes ``(spark, source_dir, ...)`` and returns a DataFrame.  Clocks
and cut-offs are keyword arguments, with defaults in :mod:`starcheck.plans.model`.

- :mod:`~starcheck.plans.ingest`: land the seven extracts as typed staging tables.
- :mod:`~starcheck.plans.profiling`: column catalog, NULL counts, exact and estimated
  distinct counts, and the required-field checks.
- :mod:`~starcheck.plans.quality`: the quality log, single rules, quarantines,
  drill-downs, feed checks and configurable rule suites.
- :mod:`~starcheck.plans.warehouse`: the star build, incremental batches, the
  load-day replay, audits, reports, reconciliation, status refresh, feed intake
  and catalog creation.
- :mod:`~starcheck.plans.insights`: delivery times, products bought together, restated sales.
- :mod:`~starcheck.plans.release`: extract rows that together pass the quality run.
- :mod:`~starcheck.plans.nightly`: every stage in order, resumable.

Each job module also holds reference SQL for DuckDB, as constants next to the
jobs it checks.
"""
