"""Column expressions for ages, surrogate keys and code normalisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrogate keys are natural key * SK_FACTOR + days since SK_EPOCH: stable across
# reruns and without global numbering.  Keys of different natural keys can only meet
# for days outside 1900 to 2173, which the primary-key audit would list.
SK_FACTOR = 100000
SK_EPOCH = dt.date(1900, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def calendar_age(as_of, dob) -> Column:
    """Difference of calendar years, not a count of birthdays.

    Born 1995-12-31, the age on 2025-01-01 is 30.  Spark's ``datediff`` in
    years counts birthdays and would give 29, so it is not used.
    """
    return (F.year(_date(as_of)) - F.year(_col(dob))).cast("bigint")


def under_age(dob, as_of, limit: int = 30) -> Column:
    """True when the calendar age is below ``limit``; NULL when the birth date is NULL."""
    return calendar_age(as_of, dob) < F.lit(limit)


def surrogate_key(key, day) -> Column:
    """Natural key * 100000 + days from 1900-01-01 to ``day``; days before count back."""
    return _col(key) * F.lit(SK_FACTOR) + F.datediff(_col(day), F.lit(SK_EPOCH)).cast("bigint")


def key_offset(sk, key) -> Column:
    """What a surrogate key adds to its natural key: a small number, which takes less room in a shuffle."""
    return F.when(_col(sk).isNotNull(), _col(sk) - _col(key) * F.lit(SK_FACTOR))


def key_from_offset(offset, key) -> Column:
    """The surrogate key that :func:`key_offset` was taken from."""
    return F.when(_col(offset).isNotNull(), _col(key) * F.lit(SK_FACTOR) + _col(offset))


def country_code(c) -> Column:
    """Normal form of a country code: without white space around it, upper case; blank becomes NULL."""
    norm = F.upper(F.btrim(_col(c), F.lit(" \t\n\v\f\r")))
    return F.when(norm != F.lit(""), norm)


def fold_text(c) -> Column:
    """Trimmed, lower-cased text for case-insensitive comparison of names."""
    return F.lower(F.trim(_col(c)))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
