"""Aggregate expressions. All use partial aggregation before the shuffle, so they tolerate skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, sqrt, struct


def row_order_key(order_cols: Sequence[str]) -> Column:
    """Build a single sort key. Spark does not preserve row order, so this key always defines "first" and "last"."""
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)


def last_non_null(column: str, order_col: str) -> Column:
    """Return the last non-null value of a column, ordered by ``order_col``, under the column's original name."""
    return expr(
        f"max_by({column}, {order_col}) FILTER (WHERE {column} IS NOT NULL) AS {column}"
    )


def sum_or_zero(value: Column) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0.0))


def rmse(error: Column) -> Column:
    """Return the root mean squared error, ignoring nulls."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Return the mean absolute error, ignoring nulls."""
    return avg(F.abs(error))
