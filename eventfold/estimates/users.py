"""Approximate user metrics: daily distinct counts, rollups, audience overlap and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    count,
    expr,
    grouping_id,
    hll_union_agg,
    inline,
    least,
    lit,
    size,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from eventfold.estimates.sketches import (
    PRECISION,
    distinct_estimate,
    distinct_sketch,
    fingerprint,
)
from eventfold.functions.times import week_start
from eventfold.operators.events import user_events
from eventfold.operators.joins import join_on
from eventfold.plans.spec import USER
from eventfold.storage import materialize


def daily_users(log: DataFrame) -> DataFrame:
    """Count events exactly and estimate distinct users per event type, day, app and platform."""
    return log.groupBy("event_name", "event_date", "app_info.id", "platform").agg(
        count(USER).alias("event_times"),
        distinct_estimate(distinct_sketch(fingerprint(col(USER)))).alias(
            "approx_users"
        ),
    )


def user_summaries(log: DataFrame) -> DataFrame:
    """Build a mergeable `users` sketch per day, app and event type."""
    user_sketch = distinct_sketch(fingerprint(col(USER))).alias("users")
    return user_events(log).groupBy("event_date", "id", "event_name").agg(user_sketch)


def users_from_summaries(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate users by app, by (app, week) and by (app, week, event type)."""
    group_keys = ["id", "event_name", "week_start"]
    grain = lit(["event_week", "app_week", "app"])[bit_count(grouping_id())]
    return (
        summaries.withColumn("week_start", week_start())
        .groupingSets([group_keys, ["id", "week_start"], ["id"]], *group_keys)
        .agg(
            grain.alias("grain"),
            size(collect_set("event_date")).cast("long").alias("n_days"),
            distinct_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .select("grain", *group_keys, "n_days", "approx_users")
    )


def audience_overlap(log: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of event types in an app.

    The self-join uses one Theta sketch per app and event type, so its cost does not grow with the
    number of users.
    """
    sketches = materialize(
        user_events(log)
        .groupBy("id", "event_name")
        .agg(theta_sketch_agg(fingerprint(col(USER)), PRECISION).alias("users"))
    )
    pairs = join_on(
        sketches.toDF("id", "event_a", "users_a"),
        sketches.toDF("id", "event_b", "users_b"),
        ["id"],
        also=[col("event_a") < col("event_b")],
    )
    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return pairs.select(
        "id",
        "event_a",
        "event_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def heavy_users(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: users who account for at least `min_share` of their app's events.

    Users below half of `min_share` are never returned. The frequent-items sketch is sized for an
    error below `min_share / 5`, and the filter threshold is midway between `min_share / 2` and
    `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    return (
        user_events(log)
        .groupBy("id")
        .agg(
            count("*").alias("app_events"),
            expr(f"approx_top_k({USER}, {top_k}, {max_tracked})").alias("heaviest"),
        )
        .select("id", "app_events", inline("heaviest").alias(USER, "approx_events"))
        .filter(col("approx_events") >= 0.75 * min_share * col("app_events"))
        .select("id", USER, "app_events", "approx_events")
    )
