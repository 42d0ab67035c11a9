"""User activity metrics, all derived from rows at the user-day grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from eventfold.functions.aggregates import count_events_of_type, earliest, total
from eventfold.functions.params import INT_SLOT, amount, param
from eventfold.functions.times import cross_join_calendar
from eventfold.operators.events import with_app_id
from eventfold.operators.joins import join_on
from eventfold.plans.spec import INSTALLATION, USER, USER_DAY
from eventfold.storage import materialize

MICROS_PER_CENT = 10_000


def user_days(log: DataFrame) -> DataFrame:
    """Aggregate all events to one row per user, app, platform and day. Null keys group together."""
    return (
        with_app_id(log)
        .withColumn("group_id", param("group_id", INT_SLOT))
        .groupBy(*USER_DAY)
        .agg(
            earliest(col("geo.country")).alias("country"),
            earliest(col("group_id")).alias("group_id"),
            count("*").alias("n_events"),
            count_events_of_type("ad_view").alias("n_ad_views"),
            count_events_of_type("purchase").alias("n_purchases"),
            total(amount("purchase", "revenueCents")).alias("revenue_cents"),
            total(amount("ad_view", "revenueMicros")).alias("revenue_micros"),
            total(amount("heartbeat", "engagedMs")).alias("engaged_ms"),
        )
    )


def daily_overview(log: DataFrame) -> DataFrame:
    """Compute daily active and new users, buyers, and purchase and ad revenue by app and platform."""
    first_day = F.min("event_date").over(Window.partitionBy(*INSTALLATION))
    has_user = isnotnull(USER)
    total_cents = col("revenue_cents") + col("revenue_micros") / MICROS_PER_CENT
    return (
        user_days(log)
        .withColumn("is_new", col("event_date") == first_day)
        .groupBy("event_date", "id", "platform")
        .agg(
            count(USER).alias("active_users"),
            count_if(has_user & col("is_new")).alias("new_users"),
            count_if(has_user & (col("n_purchases") > 0)).alias("buyers"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.sum("revenue_micros").alias("revenue_micros"),
        )
        .withColumn("cents_per_user", try_divide(total_cents, col("active_users")))
    )


def rolling_users(
    log: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users per app and date over trailing windows of `window_sizes` days.

    Each active user-day emits a +1 delta, then a -1 when it leaves the window or the user is next
    active. A running sum of the deltas avoids exploding each user into one row per window day.
    """
    names = {size: f"users_{size}d" for size in window_sizes}

    def build_delta(day: Column, sign: int, affected_windows: Sequence[int]) -> Column:
        delta = when(isnotnull(USER), sign).otherwise(0)
        fields = [
            (delta if s in affected_windows else lit(0)).alias(name)
            for s, name in names.items()
        ]
        return struct(
            day.alias("event_date"), lit(sign > 0).alias("is_logged"), *fields
        )

    decrements = [
        build_delta(least(date_add("event_date", s), "next_day"), -1, [s])
        for s in window_sizes
    ]
    user_window = Window.partitionBy("id", USER).orderBy("event_date")
    deltas = materialize(
        log.select("app_info.id", USER, "event_date")
        .distinct()
        .withColumn("next_day", lead("event_date").over(user_window))
        .select(
            "id",
            inline(array(build_delta(col("event_date"), 1, window_sizes), *decrements)),
        )
        .groupBy("id", "event_date")
        .agg(
            F.max("is_logged").alias("is_logged"),
            *[F.sum(n).alias(n) for n in names.values()],
        )
    )
    date_spine = cross_join_calendar(
        deltas.select("id").distinct(), deltas.filter("is_logged")
    )
    running_window = Window.partitionBy("id").orderBy("event_date")
    return (
        join_on(date_spine, deltas, ["id", "event_date"], "left")
        .fillna(0)
        .select(
            "id",
            "event_date",
            *[F.sum(n).over(running_window).alias(n) for n in names.values()],
        )
        .withColumn(
            "stickiness", try_divide(names[min(window_sizes)], names[max(window_sizes)])
        )
    )
