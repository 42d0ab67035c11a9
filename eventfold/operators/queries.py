"""Queries that run each operator against a data folder without writing a table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventfold.functions.params import (
    DOUBLE_SLOT,
    INT_SLOT,
    STRING_SLOT,
    param,
    has_duplicate_key,
)
from eventfold.operators.backfill import backfill
from eventfold.operators.events import exclude_event_types, filter_events, with_app_id
from eventfold.operators.flatten import select_base_fields, flatten
from eventfold.operators.matching import find_new_rows
from eventfold.operators.report import build_report_from_log
from eventfold.plans import (
    Match,
    Measure,
    Param,
    ReportPlan,
    TablePlan,
    TableShape,
    plan_event,
    presets,
)
from eventfold.plans.reports import columns_by_prefix
from eventfold.plans.spec import INSTALLATION, USER, USER_DAY
from eventfold.plans.tables import cataloged_slots
from eventfold.sources.folder import DataFolder
from eventfold.storage import materialize

TIME_COLUMNS = ("event_date", "event_timestamp")
EVENT_COLUMNS = ("event_name", *TIME_COLUMNS, *INSTALLATION)


def _flatten_params(log: DataFrame, plan: TablePlan) -> DataFrame:
    return flatten(log, plan.with_base_columns({*TIME_COLUMNS, USER}))


def _plan_from_config(data: DataFolder, event_name: str) -> TablePlan:
    slots = cataloged_slots(data.catalog, data.key_spec).get(event_name, {})
    return plan_event(event_name, slots, data.key_spec)


def _build_report(
    log: DataFrame, table_plan: TablePlan, *measures: Measure
) -> DataFrame:
    """Build a report grouped only by the common dimensions."""
    return build_report_from_log(
        log, ReportPlan(table_plan, [p.key for p in table_plan.params], measures)
    )


def filter_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the log to `app_remove` events."""
    return filter_events(
        with_app_id(DataFolder(spark, sf_dir).log), "app_remove"
    ).select(*EVENT_COLUMNS)


def exclude_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter out the event types that the configuration excludes from the flat tables."""
    data = DataFolder(spark, sf_dir)
    return exclude_event_types(
        with_app_id(data.log), data.event_spec.excluded_events
    ).select(*EVENT_COLUMNS)


def extract_param(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the channel and campaign of each `first_launch` event, or null if missing."""
    params = (Param("channel", STRING_SLOT), Param("campaign", STRING_SLOT))
    return _flatten_params(
        DataFolder(spark, sf_dir).log, TablePlan("first_launch", params)
    )


def cast_param(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast integer parameters of `app_error` events to string (the default), bigint and boolean."""
    is_fatal = Param("isFatal", INT_SLOT, "BOOLEAN")
    params = (Param("errorCode", INT_SLOT), presets.SESSION_ID, is_fatal)
    return _flatten_params(
        DataFolder(spark, sf_dir).log, TablePlan("app_error", params)
    )


def select_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the `purchase` parameters selected by the catalog and allowlist, preserving order."""
    data = DataFolder(spark, sf_dir)
    return _flatten_params(data.log, _plan_from_config(data, "purchase"))


def snake_case_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the `level_end` keys `levelNo` and `Stars` as columns `level_no` and `_stars`."""
    params = (presets.LEVEL_NO, Param("Stars", INT_SLOT))
    return _flatten_params(
        DataFolder(spark, sf_dir).log, TablePlan("level_end", params)
    )


def suffix_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten `store_open` events, disambiguating `group_id` and `groupId` by numeric suffix."""
    return _flatten_params(DataFolder(spark, sf_dir).log, presets.STORE_OPEN)


def pin_fixed_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten `session_begin` events with only the pinned keys, which need no catalog entry."""
    data = DataFolder(spark, sf_dir)
    return _flatten_params(data.log, plan_event("session_begin", {}, data.key_spec))


def flatten_base_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the base columns (leading expressions and struct fields) of every event."""
    return select_base_fields(DataFolder(spark, sf_dir).log)


def flatten_event(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each `ad_tap` event into a wide row defined by the catalog and configuration."""
    data = DataFolder(spark, sf_dir)
    return flatten(data.log, _plan_from_config(data, "ad_tap"))


def extract_param_first_entry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the first entry per key from `screen_open` events and flag duplicate keys."""
    slots = {"group_id": INT_SLOT, "screen": STRING_SLOT, "dwellMs": STRING_SLOT}
    params = [Param(key, slot) for key, slot in slots.items()]
    plan = TablePlan("screen_open", params, TableShape(on_repeat="first"))
    has_duplicates = has_duplicate_key(lit(list(slots))).alias("had_repeat")
    log = DataFolder(spark, sf_dir).log
    return flatten(log, plan.with_base_columns({*TIME_COLUMNS, USER}), has_duplicates)


def new_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming events of any type whose identity key is not already in the log."""
    data = DataFolder(spark, sf_dir)
    return find_new_rows(
        with_app_id(data.delivery).select(*EVENT_COLUMNS), with_app_id(data.log)
    )


def new_events_custom_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming events whose user-day is not in the log, using null-safe equality."""
    data = DataFolder(spark, sf_dir)
    match = Match(USER_DAY, "<=>")
    return find_new_rows(
        with_app_id(data.delivery).select(*EVENT_COLUMNS), with_app_id(data.log), match
    )


def new_events_any_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming purchases that match no existing purchase on order reference or timestamp."""
    data = DataFolder(spark, sf_dir)
    plan = TablePlan("purchase", (presets.ORDER_REF,))
    match = Match(("order_ref", "event_timestamp"), connective="or")
    incoming_df = flatten(data.delivery, plan).select(
        *TIME_COLUMNS, *INSTALLATION, "order_ref"
    )
    existing_df = flatten(data.log, plan).select(*match.columns)
    return find_new_rows(materialize(incoming_df), materialize(existing_df), match)


def new_events_past_high_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming events past the high-water mark for their event type.

    An event is new unless an existing one is at least as recent in both date and timestamp.
    """
    data = DataFolder(spark, sf_dir)
    match = Match(("event_name", *TIME_COLUMNS), ("=", ">=", ">="))
    return find_new_rows(
        with_app_id(data.delivery).select(*EVENT_COLUMNS), data.log, match
    )


def backfill_first_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill country and group with the first non-null value per user, day and event type."""
    log = with_app_id(DataFolder(spark, sf_dir).log)
    events_df = log.select(
        *EVENT_COLUMNS, "geo.country", param("group_id", INT_SLOT).alias("group_id")
    )
    return backfill(
        events_df, ["country", "group_id"], within=(*USER_DAY, "event_name")
    )


def backfill_by_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all group, country and version columns of `store_open` events."""
    plan = presets.STORE_OPEN
    backfill_cols = columns_by_prefix(plan, ["group_id", "country", "version"])
    flat_df = flatten(DataFolder(spark, sf_dir).log, plan)
    events_df = materialize(
        flat_df.select(*TIME_COLUMNS, *INSTALLATION, "entry_point", *backfill_cols)
    )
    return backfill(events_df, backfill_cols)


def group_by_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count `ad_tap` events, grouping by every parameter not in `dropped_keys`."""
    params = (
        presets.GROUP_ID,
        presets.AD_FORMATS[0],
        presets.AD_NETWORK,
        presets.REQUEST_ID,
    )
    plan = ReportPlan(TablePlan("ad_tap", params), dropped_keys=("requestId",))
    return build_report_from_log(DataFolder(spark, sf_dir).log, plan)


def event_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count `session_begin` events with a non-null user. Every report has this count; it can be 0."""
    return _build_report(
        DataFolder(spark, sf_dir).log, TablePlan("session_begin", (presets.GROUP_ID,))
    )


def measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate started levels with min, max and the default: a sum named after its source."""
    return _build_report(
        DataFolder(spark, sf_dir).log,
        presets.LEVEL_START,
        Measure("level_no"),
        Measure("level_no", "lowest_level", "min"),
        Measure("level_no", "highest_level", "max"),
    )


def measure_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and average of the distinct levels started."""
    return _build_report(
        DataFolder(spark, sf_dir).log,
        presets.LEVEL_START,
        Measure("level_no", "levels", "count", distinct=True),
        Measure("level_no", "mean_level", "avg", distinct=True),
    )


def measure_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum engagement time after casting it from string to bigint."""
    return build_report_from_log(
        DataFolder(spark, sf_dir).log, presets.ENGAGEMENT_REPORT
    )


def daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report purchases, revenue and buyers by day, app, platform, country and experiment group."""
    return build_report_from_log(DataFolder(spark, sf_dir).log, presets.PURCHASE_REPORT)


def report_expression_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report level results using arbitrary SQL aggregates over an expression and cast strings."""
    slots = {"score": INT_SLOT, "outcome": STRING_SLOT, "playSecs": DOUBLE_SLOT}
    params = (presets.GROUP_ID, *[Param(key, slot) for key, slot in slots.items()])
    return _build_report(
        DataFolder(spark, sf_dir).log,
        TablePlan("level_end", params),
        Measure("outcome = 'win'", "wins", "count_if"),
        Measure("score", "best_score", "max", cast_type="BIGINT"),
        Measure("score", "median_score", "median", cast_type="BIGINT"),
        Measure("score", "score_stddev", "stddev_samp", cast_type="BIGINT"),
        Measure("play_secs", "avg_play_secs", "avg", cast_type="DOUBLE"),
    )


def report_distinct_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report ad views with exact distinct aggregates on three columns and a non-distinct sum."""
    revenue = Measure("revenue_micros", cast_type="BIGINT")
    return _build_report(
        DataFolder(spark, sf_dir).log,
        TablePlan(
            "ad_view", (presets.GROUP_ID, presets.REQUEST_ID, presets.REVENUE_MICROS)
        ),
        Measure(USER, "viewers", "count", distinct=True),
        Measure("request_id", "requests", "count", distinct=True),
        revenue,
        replace(revenue, name="distinct_micros_sum", distinct=True),
        replace(revenue, name="distinct_micros_avg", func="avg", distinct=True),
    )
