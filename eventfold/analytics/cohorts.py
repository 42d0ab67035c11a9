"""Retention and cumulative revenue for daily install cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    explode,
    first,
    lead,
    sequence,
    when,
)

from eventfold.functions.aggregates import sortable_struct, total
from eventfold.functions.params import STRING_SLOT, amount, param
from eventfold.functions.times import last_date
from eventfold.operators.events import filter_events, user_events
from eventfold.plans.spec import USER

LAUNCH = "first_launch"
MEMBER = (USER, "id")


def retention(log: DataFrame) -> DataFrame:
    """Compute day-N retention for each app's first-launch cohorts."""
    member_days = (
        user_events(log)
        .groupBy(*MEMBER, "event_date")
        .agg(F.max(col("event_name") == LAUNCH).alias("launched"))
    )
    cohort_keys = ["id", "cohort_date"]
    active_counts = (
        _filter_since_first_launch(member_days)
        .groupBy(*cohort_keys, "day_no")
        .agg(count("*").alias("n_active"))
    )
    return (
        _fill_missing_days(active_counts, cohort_keys, log)
        .select(*cohort_keys, "day_no", "cohort_size", "n_active")
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def cumulative_revenue(log: DataFrame) -> DataFrame:
    """Compute cumulative revenue by app, channel and days since first launch.

    Day N includes only cohorts that are at least N days old on the last date in the log.
    """
    is_launch = col("event_name") == LAUNCH
    revenue_cols = {
        "revenue_cents": amount("purchase", "revenueCents"),
        "revenue_micros": amount("ad_view", "revenueMicros"),
    }
    revenue_aggs = [total(name).alias(name) for name in revenue_cols]
    member_days = (
        filter_events(user_events(log), LAUNCH, "purchase", "ad_view")
        .withColumns(
            {"channel": when(is_launch, param("channel", STRING_SLOT)), **revenue_cols}
        )
        .groupBy(*MEMBER, "event_date")
        .agg(
            F.max(is_launch).alias("launched"),
            F.min(sortable_struct(col("channel"))).alias("channel"),
            *revenue_aggs,
        )
        .withColumn(
            "channel", F.min("channel").over(Window.partitionBy(*MEMBER))["value"]
        )
    )
    cohort_keys = ["id", "channel", "cohort_date"]
    n_active = count("*").alias("n_active")
    daily_metrics = (
        _filter_since_first_launch(member_days)
        .groupBy(*cohort_keys, "day_no")
        .agg(n_active, *revenue_aggs)
    )
    running_window = Window.partitionBy(*cohort_keys).orderBy("day_no")
    return (
        _fill_missing_days(daily_metrics, cohort_keys, log)
        .withColumns({name: F.sum(name).over(running_window) for name in revenue_cols})
        .groupBy("id", "channel", "day_no")
        .agg(F.sum("cohort_size").alias("n_users"), *revenue_aggs)
    )


def _filter_since_first_launch(member_days: DataFrame) -> DataFrame:
    """Keep rows on or after each member's first launch, adding `cohort_date` and `day_no`.

    Each window partition holds at most one row per calendar day.
    """
    launch_date = when(col("launched"), col("event_date"))
    return (
        member_days.withColumn(
            "cohort_date", F.min(launch_date).over(Window.partitionBy(*MEMBER))
        )
        .withColumn("day_no", date_diff("event_date", "cohort_date"))
        .filter(col("day_no") >= 0)
    )


def _fill_missing_days(
    daily_metrics: DataFrame, cohort_keys: Sequence[str], log: DataFrame
) -> DataFrame:
    """Zero-fill each cohort's missing days through the log's last date, and add `cohort_size`.

    Every member is active on day 0, so that row always exists and gives the cohort size.
    """
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("day_no")
    metric_cols = [
        name for name in daily_metrics.columns if name not in (*cohort_keys, "day_no")
    ]
    fill_until = coalesce(lead("day_no").over(cohort_window) - 1, col("last_day_no"))
    is_logged = col("day_no") == col("logged_day_no")
    return (
        daily_metrics.withColumn(
            "last_day_no", date_diff(last_date(log), "cohort_date")
        )
        .withColumns(
            {"until": fill_until, "cohort_size": first("n_active").over(cohort_window)}
        )
        .withColumnRenamed("day_no", "logged_day_no")
        .withColumn("day_no", explode(sequence("logged_day_no", "until")))
        .withColumns(
            {name: when(is_logged, col(name)).otherwise(0) for name in metric_cols}
        )
    )
