"""Aggregation and formatting of monetary amounts, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_CENT = 0.005


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(amount: Column | str) -> Column:
    """Check that the amount is finite: false for infinities and NaN (ordered above infinity), null for null."""
    return F.abs(amount) < math.inf


def finite_or_null(amount: Column | str) -> Column:
    """Replace NaN and infinite amounts with null so that aggregates skip them."""
    return F.when(is_finite(amount), _to_column(amount))


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN amounts with null so that aggregates skip them."""
    return F.when(~F.isnan(amount), _to_column(amount))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def finite_sum(amount: Column | str) -> Column:
    """Sum the finite amounts, returning 0 if there are none."""
    return sum_or_zero(finite_or_null(amount))


def revenue_ratio(revenue: Column, base: Column) -> Column:
    """Return `revenue / base`, or null if the base is too small for a meaningful ratio."""
    return F.when(base >= HALF_CENT, F.try_divide(revenue, base))


def format_dollars(amount: Column | str, commas: bool = True) -> Column:
    """Format an amount like $1,234.50 or $-7.00. Null and NaN are formatted as $nan."""
    amount = _to_column(amount)
    return (
        F.when(
            is_finite(amount), F.format_string("$%,.2f" if commas else "$%.2f", amount)
        )
        .when(amount == math.inf, "$inf")
        .when(amount == -math.inf, "$-inf")
        .otherwise("$nan")
    )
