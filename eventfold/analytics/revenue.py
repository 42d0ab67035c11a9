"""Revenue analytics: ads, weekly purchases, the purchase funnel, attribution and experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from eventfold.functions.aggregates import earliest, total
from eventfold.functions.frames import union_by_name
from eventfold.functions.params import INT_SLOT, STRING_SLOT, amount, param
from eventfold.functions.times import DAY, SECOND, week_start
from eventfold.operators.events import filter_events, user_events
from eventfold.operators.joins import join_on, salted_join
from eventfold.operators.report import build_report_from_log
from eventfold.operators.sequences import as_of_join
from eventfold.plans import ReportPlan, ReportShape, TablePlan, presets
from eventfold.plans.spec import USER, USER_DAY
from eventfold.storage import materialize

AD_EVENTS = ("ad_request", "ad_view", "ad_tap")
TOUCH_EVENTS = ("first_launch", "promo_open")


def ad_performance(log: DataFrame) -> DataFrame:
    """Aggregate ad requests, views, taps and revenue per day, app and ad network."""
    network = param("adNetwork", STRING_SLOT).alias("ad_network")
    counts = [
        count_if((col("event_name") == name) & isnotnull(USER)).alias(f"{name}_times")
        for name in AD_EVENTS
    ]
    return (
        filter_events(log, *AD_EVENTS)
        .groupBy("event_date", "app_info.id", network)
        .agg(*counts, F.sum(amount("ad_view", "revenueMicros")).alias("revenue_micros"))
        .withColumn("fill_rate", try_divide("ad_view_times", "ad_request_times"))
        .withColumn("tap_rate", try_divide("ad_tap_times", "ad_view_times"))
    )


def weekly_purchases(log: DataFrame) -> DataFrame:
    """Roll up purchases by week, app and backfilled country, counting distinct buyers per level."""
    user_day_plan = ReportPlan(
        TablePlan("purchase", (presets.REVENUE_CENTS,)),
        dropped_keys=("revenueCents",),
        measures=(presets.REVENUE,),
        shape=ReportShape(backfill_prefixes=("country",), non_dimensions=()),
    )
    rollup_cols = ["week_start", "id", "country"]
    grain = lit(["country", "app", "week", "total"])[bit_count(grouping_id())]
    return (
        build_report_from_log(log, user_day_plan)
        .withColumn("week_start", week_start())
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.sum("purchase_times").alias("purchase_times"),
            F.sum("revenue_cents").alias("revenue_cents"),
            count_distinct(USER).alias("buyers"),
        )
        .select("grain", *rollup_cols, "purchase_times", "revenue_cents", "buyers")
    )


def purchase_funnel(log: DataFrame) -> DataFrame:
    """Count users who open the store, then check out, then purchase, per day, app and platform."""
    event_time = col("event_timestamp")
    funnel_events = filter_events(
        user_events(log), "store_open", "checkout", "purchase"
    )
    events = materialize(funnel_events.select(*USER_DAY, "event_name", event_time))

    def advance_funnel(previous_step: DataFrame, event_name: str) -> DataFrame:
        return (
            salted_join(
                filter_events(events, event_name), previous_step, USER_DAY, "inner"
            )
            .filter(event_time >= col("reached_at"))
            .groupBy(*USER_DAY, "opened_at")
            .agg(F.min(event_time).alias("reached_at"))
        )

    opened = (
        filter_events(events, "store_open")
        .groupBy(*USER_DAY)
        .agg(F.min(event_time).alias("opened_at"))
        .withColumn("reached_at", col("opened_at"))
    )
    checked_out = advance_funnel(opened, "checkout")
    purchased = advance_funnel(checked_out, "purchase")
    steps = {"n_opened": opened, "n_checked_out": checked_out, "n_purchased": purchased}
    duration = when(col("step") == "n_purchased", col("reached_at") - col("opened_at"))
    return (
        union_by_name(
            users.withColumn("step", lit(name)) for name, users in steps.items()
        )
        .groupBy("event_date", "id", "platform")
        .agg(
            *[count_if(col("step") == name).alias(name) for name in steps],
            (avg(duration) / SECOND).alias("avg_secs_to_purchase"),
        )
    )


def attribute_purchases(log: DataFrame, lookback: int = 7 * DAY) -> DataFrame:
    """Attribute each purchase to the user's last-touch campaign in that app within `lookback`."""
    is_purchase = col("event_name") == "purchase"
    events = materialize(
        filter_events(log, "purchase", *TOUCH_EVENTS).select(
            USER,
            "app_info.id",
            "event_timestamp",
            "event_name",
            amount("purchase", "revenueCents").alias("revenue_cents"),
            when(~is_purchase, param("campaign", STRING_SLOT)).alias("campaign"),
        )
    )
    purchases = events.filter(is_purchase).drop("event_name", "campaign")
    touch_time = col("latest.event_timestamp")
    within_lookback = col("event_timestamp") - touch_time <= lookback
    return as_of_join(
        purchases, events.filter(isnotnull("campaign")), [USER, "id"], "campaign"
    ).select(
        *purchases.columns,
        when(within_lookback, col("latest.campaign")).alias("campaign"),
        when(within_lookback, touch_time).alias("touch_timestamp"),
    )


def compare_groups(log: DataFrame) -> DataFrame:
    """Compare revenue per user across each app's experiment groups using Welch's t-statistic.

    The group with the lowest ID is the control. Users are assigned to the first group they appear
    in; `n_switchers` counts those who also appear in other groups.
    """
    members = (
        user_events(log)
        .select(
            USER,
            "id",
            "event_timestamp",
            param("group_id", INT_SLOT).alias("group_id"),
            amount("purchase", "revenueCents").alias("cents"),
        )
        .groupBy(USER, "id", "group_id")
        .agg(
            F.min("event_timestamp").alias("event_timestamp"),
            F.sum("cents").alias("cents"),
        )
        .groupBy(USER, "id")
        .agg(
            earliest(col("group_id")).alias("first_group"),
            (count("group_id") > 1).alias("switched"),
            total("cents").alias("cents"),
        )
    )
    group_stats = materialize(
        members.filter(isnotnull("first_group"))
        .groupBy("id", col("first_group").alias("group_id"))
        .agg(
            count("*").alias("n_users"),
            count_if("switched").alias("n_switchers"),
            avg("cents").alias("mean_cents"),
            var_samp("cents").alias("var_cents"),
        )
    )
    squared_error = col("var_cents") / col("n_users")
    summary = struct("group_id", "mean_cents", squared_error.alias("squared_error"))
    controls = group_stats.groupBy("id").agg(F.min(summary).alias("control"))
    welch_t = try_divide(
        col("mean_cents") - col("control.mean_cents"),
        sqrt(squared_error + col("control.squared_error")),
    )
    is_treated = col("group_id") != col("control.group_id")
    comparison = join_on(group_stats, controls, ["id"]).withColumn(
        "welch_t", when(is_treated, welch_t)
    )
    return comparison.drop("control")
