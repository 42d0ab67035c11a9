"""Event filters. All of them are pushed down to the Parquet scan."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from eventfold.plans.spec import USER


def filter_events(log: DataFrame, *event_names: str) -> DataFrame:
    """Keep only events of the given types."""
    return log.filter(col("event_name").isin(list(event_names)))


def exclude_event_types(log: DataFrame, event_names: Collection[str]) -> DataFrame:
    """Drop events of the given types."""
    return log.filter(~col("event_name").isin(list(event_names)))


def filter_by_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Keep only rows whose `event_date` is in `dates`."""
    return df.filter(col("event_date").isin(list(dates)))


def with_app_id(log: DataFrame) -> DataFrame:
    """Add `app_info.id` as the top-level `id` column used in keys and event identities."""
    return log.withColumn("id", col("app_info.id"))


def user_events(log: DataFrame) -> DataFrame:
    """Return events with a non-null user, adding the app `id` column."""
    return with_app_id(log).filter(isnotnull(USER))
