"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def explode_values(values: Iterable) -> Column:
    """Explode a small collection of literals or columns into one row per value."""
    return F.explode(F.array(*[F.lit(value) for value in values]))


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that uses it. Wrapping it in a
    generator prevents this, as a filter cannot be pushed below the generator of its column.
    """
    return explode_values([expression])


def div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend).cast("long"), F.lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def round_to_two_decimals(value: ColumnOrName) -> Column:
    """Round to ``decimal(10,2)``, with ties away from zero (HALF_UP); null on overflow."""
    return as_column(value).try_cast("decimal(10,2)")
