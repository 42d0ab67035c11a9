"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_add,
    weekday,
)

# Durations in microseconds, the unit of event_timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_to(micros: Column, interval: int) -> Column:
    """Round epoch microseconds down to a multiple of `interval`, including times before 1970."""
    return micros - pmod(micros, lit(interval))


def utc_time(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", micros, expr(EPOCH))


def utc_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch microseconds.

    `timestamp_diff` would use the session time zone and shift times in a daylight saving time gap.
    """
    return call_function(
        "div", timestamp - expr(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date((floor_to(micros, DAY) / DAY).cast("int"))


def week_start(date_col: str = "event_date") -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def last_date(log: DataFrame) -> Column:
    """Return the latest `event_date` in the log as a scalar subquery."""
    return log.agg(F.max("event_date")).scalar()


def cross_join_calendar(df: DataFrame, log: DataFrame) -> DataFrame:
    """Cross join `df` with a date spine from the log's earliest to latest `event_date`."""
    date_spine = log.agg(sequence(F.min("event_date"), F.max("event_date"))).scalar()
    return df.withColumn("event_date", date_spine).withColumn(
        "event_date", explode("event_date")
    )
