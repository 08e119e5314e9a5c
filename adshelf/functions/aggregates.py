"""Aggregate expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 for groups with no matches."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def collect_ordered_list(
    item: Column, order_by: str, condition: Column | None = None
) -> Column:
    """Collect a group's items into an array sorted by ``order_by``; empty if no row matches ``condition``.

    The array is built in a single task, so limit the group size first.
    """
    entry = F.struct(F.col(order_by), item.alias("item"))
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )["item"]
