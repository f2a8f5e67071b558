"""Cleansing and aggregation of amounts and quantities. Line amounts use 64-bit arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, when

from smeltery.functions import ColumnOrName, as_column


def default_if_null(column: ColumnOrName, value: object = 0) -> Column:
    """Replace nulls with ``value``."""
    return coalesce(column, lit(value))


def total(column: ColumnOrName) -> Column:
    """Sum a column, treating nulls as 0."""
    return default_if_null(F.sum(column))


def weighted_total(column: ColumnOrName, weight_col: str = "weight") -> Column:
    """Compute the :func:`total` of a column, weighting each row by ``weight_col``."""
    return total(col(weight_col) * as_column(column))


def line_amount(quantity: ColumnOrName, unit_amount: ColumnOrName) -> Column:
    """Multiply quantity by a unit price or cost, casting to long to avoid 32-bit overflow."""
    return as_column(quantity).cast("long") * as_column(unit_amount)


def repair_sales(
    sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return quantity times the absolute price, falling back to ``sales`` if that is positive."""
    expected = line_amount(quantity, F.abs(as_column(price).cast("long")))
    return coalesce(expected, _positive_or_null(sales))


def repair_price(
    sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return ``price`` if positive, otherwise sales divided by quantity, truncated toward zero."""
    nonzero_quantity = nullif(as_column(quantity), lit(0))
    unit_price = call_function("div", as_column(sales).cast("long"), nonzero_quantity)
    return coalesce(_positive_or_null(price), unit_price)


def _positive_or_null(column: ColumnOrName) -> Column:
    value = as_column(column)
    return when(value > 0, value)
