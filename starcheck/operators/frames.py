"""Small helpers for assembling one-row results without cross joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(parts: list[DataFrame], columns: list[str], dtype: str = "bigint") -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, in ``columns`` order.

    Each part is turned into ``(name, value)`` rows, the parts are unioned and a
    single global aggregate lays them out again; an absent value becomes 0.
    """
    long = reduce(
        DataFrame.unionByName,
        [p.unpivot([], [F.col(c).cast(dtype).alias(c) for c in p.columns], "name", "value") for p in parts],
    )
    return long.agg(
        *[F.coalesce(F.max(F.when(F.col("name") == c, F.col("value"))), F.lit(0).cast(dtype)).alias(c) for c in columns]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity in ``_copies``; NULLs compare equal."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
