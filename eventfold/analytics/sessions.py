"""Gap-based sessionization of each installation's events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, max_by, min_by

from eventfold.functions.aggregates import earliest, total
from eventfold.functions.params import amount
from eventfold.functions.times import MINUTE, floor_to
from eventfold.operators.events import user_events
from eventfold.operators.sequences import assign_run_numbers
from eventfold.plans.spec import INSTALLATION

SESSION_GAP = 30 * MINUTE


def aggregate_partial_sessions(
    events: DataFrame, gap: int, *measures: Column
) -> DataFrame:
    """Pre-aggregate each installation's events into time buckets of length `gap`.

    Events in one bucket always belong to the same session. Even for the busiest installation,
    the output row count is bounded by the time range rather than the event volume.
    """
    time_bucket = floor_to(col("event_timestamp"), gap).alias("period")
    partial_sessions = events.groupBy(*INSTALLATION, time_bucket).agg(
        F.min("event_timestamp").alias("start_timestamp"),
        F.max("event_timestamp").alias("end_timestamp"),
        count("*").alias("n_events"),
        *measures,
    )
    return partial_sessions.drop("period")


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: int, *measures: Column
) -> DataFrame:
    """Merge partial or existing sessions that are at most `gap` apart into numbered sessions."""
    return (
        assign_run_numbers(partial_sessions, INSTALLATION, gap)
        .groupBy(*INSTALLATION, col("run_no").alias("session_no"))
        .agg(
            F.min("start_timestamp").alias("start_timestamp"),
            F.max("end_timestamp").alias("end_timestamp"),
            F.sum("n_events").alias("n_events"),
            *measures,
        )
    )


def sessions(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its first and last events and its revenue.

    Inactivity longer than `gap` starts a new session.
    """
    event_name = col("event_name")
    partial_sessions = aggregate_partial_sessions(
        user_events(log),
        gap,
        earliest(event_name).alias("first_event"),
        earliest(event_name, bitwise_not("event_timestamp")).alias("last_event"),
        F.sum(amount("purchase", "revenueCents")).alias("revenue_cents"),
    )
    return merge_partial_sessions(
        partial_sessions,
        gap,
        min_by("first_event", "start_timestamp").alias("first_event"),
        max_by("last_event", "end_timestamp").alias("last_event"),
        total("revenue_cents").alias("revenue_cents"),
    )
