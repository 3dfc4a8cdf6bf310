"""Column expressions shared by the operators; all built from Spark's own functions."""

from starcheck.functions.columns import (
    calendar_age,
    country_code,
    fold_text,
    surrogate_key,
    under_age,
)

__all__ = ["calendar_age", "country_code", "fold_text", "surrogate_key", "under_age"]
