"""Entry points that run each analysis on the event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventfold.analytics import activity, cohorts, paths, people, revenue, sessions
from eventfold.operators.events import user_events
from eventfold.sources.folder import DataFolder
from eventfold.storage import Warehouse


def user_day_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the summary table with one wide row per user and day."""
    table = Warehouse.scratch(spark).derived("user_days")
    table.create(activity.user_days(user_events(DataFolder(spark, sf_dir).log)))
    return table.read()


def daily_app_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute active and new users, buyers and revenue per day, app and platform."""
    return activity.daily_overview(DataFolder(spark, sf_dir).log)


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users per app."""
    return activity.rolling_users(DataFolder(spark, sf_dir).log)


def ad_performance_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ad requests, views, taps and revenue per day, app and network."""
    return revenue.ad_performance(DataFolder(spark, sf_dir).log)


def weekly_report_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the purchase report by week, with subtotals."""
    return revenue.weekly_purchases(DataFolder(spark, sf_dir).log)


def purchase_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users per day who open the store, check out and purchase, in that order."""
    return revenue.purchase_funnel(DataFolder(spark, sf_dir).log)


def purchase_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last-touch campaign within a seven-day lookback."""
    return revenue.attribute_purchases(DataFolder(spark, sf_dir).log)


def group_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare revenue per user in each experiment group against the control."""
    return revenue.compare_groups(DataFolder(spark, sf_dir).log)


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute day-N retention for each daily install cohort."""
    return cohorts.retention(DataFolder(spark, sf_dir).log)


def cohort_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative revenue by days since installation, per app and channel."""
    return cohorts.cumulative_revenue(DataFolder(spark, sf_dir).log)


def user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each installation's events, splitting on inactivity gaps over 30 minutes."""
    return sessions.sessions(DataFolder(spark, sf_dir).log)


def event_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize transitions between consecutive event types within each user-day."""
    return paths.transitions(DataFolder(spark, sf_dir).log)


def screen_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each app's screens by PageRank over the navigation graph."""
    return paths.rank_screens(DataFolder(spark, sf_dir).log)


def stitch_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve installations to person IDs through shared accounts."""
    return people.persons(DataFolder(spark, sf_dir).log)


def referral_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each invited user to the root of their referral chain."""
    return people.referrals(DataFolder(spark, sf_dir).log)
