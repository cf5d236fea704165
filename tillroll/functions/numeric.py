"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    isnan,
    isnotnull,
    isnull,
    lit,
    nanvl,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Floating-point sums vary slightly with row order. Round amounts to MONEY_DECIMALS before comparing
# them with thresholds or other sums, and round scores to RANKING_DECIMALS before ranking.
MONEY_DECIMALS = 6
RANKING_DECIMALS = 9


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def double_lit(value: float | None) -> Column:
    """Return a literal of type double, even for a null value."""
    return lit(value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def all_finite(col_names: Iterable[str]) -> Column:
    """Return whether all the named columns are finite."""
    return all_of(is_finite(col(name).cast("double")) for name in col_names)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return nanvl(value, double_lit(None))


def is_missing(name: str, data_type: str) -> Column:
    """Return whether a column is null or, for floating-point types, NaN."""
    return (
        isnull(name) | isnan(name) if data_type in ("double", "float") else isnull(name)
    )


def round_money(value: Column | str) -> Column:
    """Round a monetary amount to remove floating-point noise caused by summation order."""
    return F.round(value, MONEY_DECIMALS)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: return whether any values differ, without a variance check's rounding error."""
    return F.min(value) < F.max(value)


def adjusted_skewness(value: Column | str) -> Column:
    """Aggregate: return bias-corrected sample skewness; null if n < 3, 0 for constant values."""
    n = count(value).cast("double")
    adjusted = try_divide(skewness(value) * sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(has_multiple_values(value), adjusted).otherwise(0.0))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return Pearson correlation; null for a constant column, where ``corr`` raises."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate: return the coefficient of determination; null if ``actual`` has no variance."""
    error = actual - predicted
    return when(
        has_multiple_values(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )
