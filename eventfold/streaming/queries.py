"""Queries that replay a data folder through each streaming job in batches and read its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from eventfold.functions.frames import union_by_name
from eventfold.jobs.inventory import column_profile, day_profile
from eventfold.jobs.raw import create_raw_tables
from eventfold.plans import presets
from eventfold.plans.spec import INSTALLATION
from eventfold.sources.folder import DataFolder
from eventfold.storage import Warehouse
from eventfold.streaming import ad_pairs, catalog, monitors, sessions, tables
from eventfold.streaming.replay import Replay


def stream_raw_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the log into one flattened table per event type and return daily counts per table."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    Replay(spark, tables.append_to_raw_tables, warehouse, data.raw_plans).feed(data.log)
    return day_profile(warehouse, data.raw_plans).drop("n_user_rows")


def stream_raw_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the streamed delivery into the ad view table; count total and inserted rows per key."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    plan = presets.AD_VIEW
    create_raw_tables(warehouse, data.log, [plan])
    table = warehouse.raw(plan.event_name)
    key_cols = [*INSTALLATION, "event_timestamp"]
    # This stays a pre-merge snapshot: a read keeps its file listing, and a merge only adds files.
    before_df = table.read().select(*key_cols, lit(True).alias("before"))
    Replay(spark, tables.merge_into_raw_table, warehouse, plan).feed(data.delivery)
    after_df = table.read().select(*key_cols, lit(True).alias("after"))
    n_rows = count("after")
    return (
        union_by_name([before_df, after_df])
        .groupBy(*key_cols)
        .agg(n_rows.alias("n_rows"), (n_rows - count("before")).alias("n_inserted"))
    )


def stream_report_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log and return the incrementally refreshed purchase report."""
    warehouse = Warehouse.scratch(spark)
    plan = presets.REVENUE_REPORT
    replay = Replay(spark, tables.keep_report_current, warehouse, plan)
    replay.feed(DataFolder(spark, sf_dir).log)
    return warehouse.report(plan.event_name).read()


def stream_catalog_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Switch a running stream to the next catalog before the delivery, then profile its tables."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    active_plans = list(data.raw_plans)
    replay = Replay(spark, catalog.follow_catalog, warehouse, active_plans.copy)
    with replay.running():
        replay.feed(data.log, n_batches=2)
        active_plans[:] = data.next_version.raw_plans
        replay.feed(data.delivery, n_batches=1)
    catalog.backfill_history(warehouse, active_plans)
    return column_profile(warehouse, active_plans)


def stream_unknown_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log and return the unknown parameter keys detected, with their totals."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    totals = warehouse.derived("unknown_keys")
    notices = warehouse.derived("key_notices")
    replay = Replay(spark, monitors.watch_unknown_keys, data.key_spec, totals, notices)
    replay.feed(data.log)
    return totals.read().drop("bucket")


def stream_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log and return the final counts per hour, app and event type."""
    table = Warehouse.scratch(spark).derived("hourly_counts")
    replay = Replay(spark, monitors.count_hourly, table)
    replay.feed(DataFolder(spark, sf_dir).log)
    return table.read().drop("month")


def stream_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log and return the incrementally maintained sessions."""
    table = Warehouse.scratch(spark).derived("sessions")
    replay = Replay(spark, sessions.keep_sessions, table)
    replay.feed(DataFolder(spark, sf_dir).log)
    sessions.compact_sessions(table)
    return sessions.read_sessions(table)


def stream_view_tap_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log and return the matched pairs of ad views and taps."""
    warehouse = Warehouse.scratch(spark)
    pairs_table = warehouse.derived("ad_pairs")
    state_table = warehouse.derived("ad_events")
    replay = Replay(spark, ad_pairs.pair_taps, pairs_table, state_table)
    replay.feed(DataFolder(spark, sf_dir).log)
    return pairs_table.read().drop("utc_date")
