"""Column helpers shared by the other expression modules."""

import functools
import math
from collections.abc import Callable, Hashable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for hashable arguments, such as column names and constants.

    Every operator in an expression is a call into the JVM, which a streaming job would otherwise repeat
    in each micro-batch. Expressions are immutable and session-independent, so caching them is safe.
    """
    cached_build = functools.lru_cache(maxsize=64, typed=True)(build)

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


@reusable
def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    return when(is_finite(number), as_column(number))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that the result and its negation cover every row."""
    return condition.eqNullSafe(True)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Block predicate pushdown on an expression so that downstream filters do not recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expression. It does not push down
    filters on a generator's output, while filters on other columns are still pushed down and run first.
    """
    return explode(array(value))
