"""Building blocks for column expressions that iterate over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates any expression referenced in a lambda for every element, which would make
    iterating over a long text quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running_sum(values: Column) -> Column:
    """Compute the prefix sums of a numeric array with a stride-doubling (Hillis-Steele) scan."""

    def add_stride(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(sums: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(sums) + 1)))
        return aggregate(steps, sums, add_stride)

    return bind(values, scan)
