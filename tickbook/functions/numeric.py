"""Arithmetic on stored floats, which may be NaN, infinite, zero or negative."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

INFINITY = float("inf")


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing existing columns through."""
    return F.col(value) if isinstance(value, str) else value


def double(value: ColumnOrName) -> Column:
    """Cast to double, since Spark evaluates arithmetic between two floats in 32 bits."""
    return column(value).cast("double")


def is_finite(*values: ColumnOrName) -> Column:
    """Return whether all values are finite. NaN fails because Spark orders it above infinity."""
    return reduce(and_, (F.abs(value) < INFINITY for value in values))


def is_positive(*values: ColumnOrName) -> Column:
    """Return whether all values are finite and greater than zero."""
    return reduce(
        and_, ((column(value) > 0) & (column(value) < INFINITY) for value in values)
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), column(value))


def finite_sum(value: ColumnOrName) -> Column:
    """Sum a group's finite values in double precision, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null(value)), F.lit(0.0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)
