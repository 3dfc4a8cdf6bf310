"""Generic data-quality rules.

A rule states what makes a row or a key bad.  Each rule can be *counted*,
giving one number for the quality log, or *flagged*, tagging every row that
breaks it so the row can be quarantined.  Rules are generic over tables and
columns; the sales suite in :mod:`starcheck.plans.model` is one configuration.

Counting never brings rows to the driver.  Row rules are fused into one
aggregate per table; key and link rules pre-aggregate on their key before any
join, so a heavy key collapses to one row before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcheck.functions.columns import as_date, as_timestamp

COUNTERS = (
    "completeness_errors",
    "domain_errors",
    "referential_errors",
    "uniqueness_errors",
    "range_errors",
    "future_date_errors",
    "ship_order_link_errors",
)


def _any(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


class RowRule:
    """A rule decided by one row alone."""

    counter: str
    tag: str

    def violation(self, df: DataFrame) -> Column:  # pragma: no cover - interface
        raise NotImplementedError


@dataclass(frozen=True)
class Complete(RowRule):
    """A row is incomplete when any required column is NULL; an empty string is not NULL."""

    columns: tuple[str, ...]
    counter: str = "completeness_errors"
    tag: str = "completeness"

    def violation(self, df: DataFrame) -> Column:
        return _any(_q(c).isNull() for c in self.columns)


@dataclass(frozen=True)
class InRange(RowRule):
    """A non-NULL value must lie within the bounds; NULL never breaks a range."""

    column: str
    ge: object = None
    le: object = None
    gt: object = None
    lt: object = None
    counter: str = "range_errors"
    tag: str = "range"

    def violation(self, df: DataFrame) -> Column:
        c = _q(self.column)
        bad = []
        if self.ge is not None:
            bad.append(c < F.lit(self.ge))
        if self.gt is not None:
            bad.append(c <= F.lit(self.gt))
        if self.le is not None:
            bad.append(c > F.lit(self.le))
        if self.lt is not None:
            bad.append(c >= F.lit(self.lt))
        return c.isNotNull() & _any(bad)


@dataclass(frozen=True)
class InSet(RowRule):
    """A non-NULL value must be one of the allowed values, compared exactly."""

    column: str
    values: tuple
    counter: str = "domain_errors"
    tag: str = "domain"

    def violation(self, df: DataFrame) -> Column:
        c = _q(self.column)
        return c.isNotNull() & ~c.isin(list(self.values))


@dataclass(frozen=True)
class NotFuture(RowRule):
    """No date may lie after the run time.

    Date columns are compared with the run's date, so a date equal to that day
    passes; timestamp columns are compared with the run time itself.  NULL
    never counts, and a row with several late dates counts once.
    """

    columns: tuple[str, ...]
    run_ts: object
    counter: str = "future_date_errors"
    tag: str = "future_date"

    def violation(self, df: DataFrame) -> Column:
        types = {f.name: f.dataType for f in df.schema.fields}
        conds = []
        for c in self.columns:
            if isinstance(types[c], T.DateType):
                conds.append(_q(c) > F.lit(as_date(self.run_ts)))
            else:
                conds.append(_q(c) > F.lit(str(as_timestamp(self.run_ts))).cast(types[c]))
        return F.coalesce(_any(conds), F.lit(False))


@dataclass(frozen=True)
class Unique:
    """Key values held by more than one row; NULL is one value.  Counts values, not surplus rows."""

    keys: tuple[str, ...]
    counter: str = "uniqueness_errors"
    tag: str = "uniqueness"


@dataclass(frozen=True)
class References:
    """Every row's key must match a row of the parent table; a NULL key is an orphan."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    counter: str = "referential_errors"
    tag: str = "referential"


@dataclass(frozen=True)
class LinkedThrough:
    """Rows must reach a row of another table through a shared column.

    Counting follows the shipment-to-order rule of the quality log: a row whose
    ``via`` value is NULL or absent from ``other`` counts 1; otherwise it counts
    once for each ``other`` row with that value and a NULL ``other_id``.  As a
    row flag, a row breaks the rule when it would count at least 1.
    """

    via: str
    other: str
    other_id: str
    counter: str = "ship_order_link_errors"
    tag: str = "ship_order_link"


def parent_keys(tables: dict[str, DataFrame], rule: References) -> DataFrame:
    parent = tables[rule.parent]
    return parent.select(*[_q(p).alias(c) for p, c in zip(rule.parent_columns, rule.columns)]).distinct()


def link_profile(tables: dict[str, DataFrame], rule: LinkedThrough) -> DataFrame:
    """One row per ``via`` value of the other table: its rows and those with a NULL id."""
    return (
        tables[rule.other]
        .groupBy(_q(rule.via).alias(rule.via))
        .agg(
            F.count(F.lit(1)).alias("_link_rows"),
            F.count_if(_q(rule.other_id).isNull()).alias("_link_null_ids"),
        )
    )


# -- counting ---------------------------------------------------------------
def count_rules(df: DataFrame, rules, tables: dict[str, DataFrame]) -> DataFrame:
    """Counters of one table as rows ``(counter, value)``; rules without rows give 0."""
    row_rules = [r for r in rules if isinstance(r, RowRule)]
    uniques = [r for r in rules if isinstance(r, Unique)]
    by_counter: dict[str, list[Column]] = {}
    for r in row_rules:
        by_counter.setdefault(r.counter, []).append(r.violation(df))
    flag_cols = {f"_v_{k}": _any(v).cast("bigint") for k, v in by_counter.items()}

    parts: list[DataFrame] = []
    if uniques:
        # One scan: aggregate per key (combined map-side, so heavy keys are cheap),
        # carrying the row-level counts, then total over keys.
        first, rest = uniques[0], uniques[1:]
        per_key = df.select(*[_q(k) for k in first.keys], *[c.alias(n) for n, c in flag_cols.items()])
        per_key = per_key.groupBy(*first.keys).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.sum(n).alias(n) for n in flag_cols]
        )
        totals = per_key.agg(
            F.count_if(F.col("_rows") > 1).alias(first.counter),
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n[3:]) for n in flag_cols],
        )
        parts.append(totals)
        for u in rest:
            parts.append(
                df.groupBy(*u.keys).count().agg(F.count_if(F.col("count") > 1).alias(u.counter))
            )
    else:
        parts.append(df.agg(*[F.count_if(c == 1).alias(n[3:]) for n, c in flag_cols.items()], F.count(F.lit(1)).alias("_rows")).drop("_rows"))

    for r in rules:
        if isinstance(r, References):
            # Collapse the child to one row per key before joining the parent.
            child = df.groupBy(*[_q(c).alias(c) for c in r.columns]).count()
            orphans = child.join(parent_keys(tables, r), list(r.columns), "left_anti")
            parts.append(orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias(r.counter)))
        elif isinstance(r, LinkedThrough):
            rows = df.groupBy(_q(r.via).alias(r.via)).count()
            linked = rows.join(link_profile(tables, r), r.via, "left")
            weight = F.when(F.col("_link_rows").isNull(), F.lit(1)).otherwise(F.col("_link_null_ids"))
            parts.append(linked.agg(F.coalesce(F.sum(F.col("count") * weight), F.lit(0)).alias(r.counter)))

    long = [
        p.unpivot([], [F.col(c).cast("bigint").alias(c) for c in p.columns], "counter", "value")
        for p in parts
        if p.columns
    ]
    return reduce(DataFrame.unionByName, long)


def verdict(counters) -> Column:
    """PASS when every counter is 0, else FAIL."""
    all_zero = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counters])
    return F.when(all_zero, F.lit("PASS")).otherwise(F.lit("FAIL"))


# -- flagging ---------------------------------------------------------------
def flag_rules(df: DataFrame, rules, tables: dict[str, DataFrame], out: str = "failed_rules") -> DataFrame:
    """Add ``out``: the sorted names of the rules each row breaks (empty when none)."""
    cols = list(df.columns)
    work = df
    tags: list[Column] = []
    for i, r in enumerate(rules):
        if isinstance(r, RowRule):
            tags.append(F.when(r.violation(df), F.lit(r.tag)))
        elif isinstance(r, Unique):
            counts = df.groupBy(*r.keys).agg(F.count(F.lit(1)).alias(f"_n{i}"))
            cond = reduce(lambda a, b: a & b, [work[k].eqNullSafe(counts[k]) for k in r.keys])
            work = work.join(counts, cond, "left").drop(*[counts[k] for k in r.keys])
            tags.append(F.when(F.col(f"_n{i}") > 1, F.lit(r.tag)))
        elif isinstance(r, References):
            keys = parent_keys(tables, r).withColumn(f"_hit{i}", F.lit(True))
            work = work.join(keys, list(r.columns), "left")
            tags.append(F.when(F.col(f"_hit{i}").isNull(), F.lit(r.tag)))
        elif isinstance(r, LinkedThrough):
            prof = link_profile(tables, r).withColumnRenamed("_link_rows", f"_lr{i}").withColumnRenamed(
                "_link_null_ids", f"_ln{i}"
            )
            work = work.join(prof, r.via, "left")
            tags.append(F.when(F.col(f"_lr{i}").isNull() | (F.col(f"_ln{i}") > 0), F.lit(r.tag)))
    failed = F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    return work.select(*[_q(c) for c in cols], failed.alias(out))


def as_of_date(value) -> dt.date:
    return as_date(value)
