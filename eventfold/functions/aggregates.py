"""Aggregates that support partial aggregation, so each task shuffles one row per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, struct, when


def sortable_struct(value: Column, *order_by: Column) -> Column:
    """Build a struct of the sort keys followed by `value`, or null if `value` is null.

    The sort key defaults to `event_timestamp`. The minimum struct in a group holds the earliest
    `value`, with ties broken by the smallest value.
    """
    order_by = order_by or (F.col("event_timestamp"),)
    sort_keys = [col.alias(f"order_{index}") for index, col in enumerate(order_by)]
    return when(value.isNotNull(), struct(*sort_keys, value.alias("value")))


def earliest(value: Column, *order_by: Column) -> Column:
    """Return the group's earliest non-null value, breaking ties by the smallest value."""
    return F.min(sortable_struct(value, *order_by))["value"]


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def count_events_of_type(event_name: str) -> Column:
    """Count the rows of the given event type."""
    return count_if(F.col("event_name") == event_name)
