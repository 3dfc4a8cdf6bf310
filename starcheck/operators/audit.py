"""Audits of a built star: acceptance checks and the declared, unenforced constraints.

Spark's file tables accept key and NOT NULL declarations without enforcing
them, so these jobs check them after the load.  Each check is an aggregate
or an anti join that returns counts, never the offending rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcheck.functions.columns import under_age
from starcheck.sources.schemas import STAR_SPECS


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, name: str, allow_null: bool = False) -> DataFrame:
    """Child rows whose key matches no parent row, as one count.

    The child is first reduced to one row per key value, so the join sees each
    value once however many rows share it.  A NULL key is an orphan unless
    ``allow_null``.
    """
    c = child.select(F.col(child_key).alias("_k"))
    if allow_null:
        c = c.where(F.col("_k").isNotNull())
    per_key = c.groupBy("_k").count()
    keys = parent.select(F.col(parent_key).alias("_k")).distinct()
    return per_key.join(keys, "_k", "left_anti").agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias(name))


def history_versions(dim_customer: DataFrame) -> DataFrame:
    """Customers holding more than one version; rows here mean history works."""
    return (
        dim_customer.groupBy("Customer_ID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("version_count"))
        .where(F.col("version_count") > 1)
    )


def stale_under30_flags(dim_customer: DataFrame, audit_date) -> DataFrame:
    """Versions whose stored flag differs from the flag recomputed on ``audit_date``; NULLs never reported."""
    expected = under_age(F.col("DOB"), audit_date)
    return dim_customer.where(
        F.col("Under30_Flag").isNotNull() & F.col("DOB").isNotNull() & (F.col("Under30_Flag") != expected)
    ).select("Customer_SK", "DOB", "Under30_Flag", expected.alias("expected_flag"))


def _repeats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).count().agg(F.count_if(F.col("count") > 1).cast("bigint").alias("violations"))


def primary_keys(star: dict[str, DataFrame], specs=STAR_SPECS) -> DataFrame:
    """Key values (NULL equal to NULL) held by more than one row, per declared primary key."""
    parts = [
        _repeats(star[s.name], s.primary_key).select(
            F.lit(s.name).alias("table_name"), F.lit(s.pk_name).alias("constraint_name"), "violations"
        )
        for s in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def unique_keys(star: dict[str, DataFrame], specs=STAR_SPECS) -> DataFrame:
    """Key tuples held by more than one row, per declared unique constraint."""
    parts = [
        _repeats(star[s.name], cols).select(
            F.lit(s.name).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
        )
        for s in specs
        for name, cols in s.unique
    ]
    return reduce(DataFrame.unionByName, parts)


def foreign_keys(star: dict[str, DataFrame], specs=STAR_SPECS) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row, per declared foreign key."""
    parts = [
        orphan_count(star[s.name], star[parent], col, pcol, "violations", allow_null=True).select(
            F.lit(s.name).alias("table_name"), F.lit(name).alias("constraint_name"), "violations"
        )
        for s in specs
        for name, col, parent, pcol in s.foreign_keys
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null(star: dict[str, DataFrame], specs=STAR_SPECS) -> DataFrame:
    """NULLs in each declared NOT NULL column; one aggregate per table."""
    parts = []
    for s in specs:
        if not s.not_null:
            continue
        agg = star[s.name].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in s.not_null])
        parts.append(
            agg.unpivot([], list(s.not_null), "column_name", "null_count").select(
                F.lit(s.name).alias("table_name"), "column_name", "null_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def interval_problems(dim: DataFrame, key: str, dim_name: str) -> DataFrame:
    """Inverted, overlapping and gapped intervals and wrong current flags of one history dimension."""
    w = Window.partitionBy(key).orderBy("Effective_From")
    frm, to = F.col("Effective_From"), F.col("Effective_To")
    nxt = F.col("_next")
    marked = dim.select(key, frm, to, "Is_Current", F.lead(frm).over(w).alias("_next"))
    row_problems = F.array(
        F.when(to.isNotNull() & (to <= frm), F.lit("inverted")),
        F.when(nxt.isNotNull() & (to.isNull() | (to > nxt)), F.lit("overlap")),
        F.when(nxt.isNotNull() & (to < nxt), F.lit("gap")),
        F.when(~F.col("Is_Current").eqNullSafe(to.isNull()), F.lit("current_flag")),
    )
    per_row = (
        marked.select(key, F.explode(row_problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy(key, "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    current = (
        dim.groupBy(key)
        .agg(F.count_if(F.col("Is_Current")).alias("rows"))
        .where(F.col("rows") != 1)
        .select(key, F.lit("current_count").alias("problem"), "rows")
    )
    return per_row.unionByName(current).select(
        F.lit(dim_name).alias("dim_name"),
        F.col(key).cast("bigint").alias("natural_key"),
        "problem",
        F.col("rows").cast("bigint"),
    )


HISTORY_KEYS = {"dim_product": "Product_ID", "dim_customer": "Customer_ID", "dim_ship_status": "Order_ID"}


def history_intervals(star: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [interval_problems(star[n], k, n) for n, k in HISTORY_KEYS.items()])
