"""Query entry points that run each audit against a data folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventfold.audits import catalog, log, params, renames, reports
from eventfold.functions.params import INT_SLOT, param
from eventfold.jobs.raw import create_raw_tables, merge_raw_tables
from eventfold.jobs.reports import create_reports
from eventfold.operators.events import filter_events
from eventfold.plans import presets
from eventfold.session import run_concurrently
from eventfold.sources.catalog import (
    find_unknown_keys,
    with_new_lines,
    write_sorted_csv,
)
from eventfold.sources.folder import DataFolder
from eventfold.storage import Warehouse, new_folder


def unknown_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the catalog keys that the configuration neither allows nor ignores."""
    data = DataFolder(spark, sf_dir)
    keys_df = find_unknown_keys(data.catalog, data.key_spec)
    write_sorted_csv(keys_df, str(new_folder(spark, "unknown-keys")))
    return keys_df


def unknown_key_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the usage of each unknown key in the combined log and delivery."""
    data = DataFolder(spark, sf_dir)
    return catalog.unknown_key_usage(data.grown_log, data.catalog, data.key_spec)


def catalog_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the manually maintained catalog with the parameters observed in the log."""
    data = DataFolder(spark, sf_dir)
    return catalog.catalog_drift(data.log, data.catalog)


def raw_schema_change_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns that cataloging the entire delivery would add, rename or remove."""
    data = DataFolder(spark, sf_dir)
    extended_catalog = with_new_lines(data.catalog, data.delivery)
    return catalog.schema_changes(data.catalog, extended_catalog, data.spec)


def slot_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values lost during flattening because their slot does not match the catalog."""
    data = DataFolder(spark, sf_dir)
    return catalog.slot_mismatch_counts(data.log, data.catalog, data.key_spec)


def param_type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the slots that each parameter uses and suggest a column type."""
    return params.type_profile(DataFolder(spark, sf_dir).log)


def param_coverage_by_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often each app version sends each allowed key."""
    data = DataFolder(spark, sf_dir)
    return params.coverage_by_version(data.log, data.key_spec)


def top_param_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent values of each parameter."""
    return params.top_values(DataFolder(spark, sf_dir).log)


def unify_param_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ad views and revenue by placement, combining the old and new key names."""
    ad_views = filter_events(DataFolder(spark, sf_dir).log, "ad_view")
    revenue = param("revenueMicros", INT_SLOT)
    return params.summarize_renamed_param(
        ad_views,
        "placementId",
        "placement_id",
        INT_SLOT,
        "placement",
        revenue_micros=revenue,
    )


def key_rename_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unknown keys in the log and delivery that are likely renames of known keys."""
    data = DataFolder(spark, sf_dir)
    return renames.rename_suggestions(data.grown_log, data.key_spec)


def validate_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the log schema and count data quality issues per event type and day."""
    return log.count_defects(DataFolder(spark, sf_dir).as_written("event_log"))


def identity_collision_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find event identity keys shared by multiple rows across the log and delivery."""
    data = DataFolder(spark, sf_dir)
    return log.identity_collisions(data.log, data.delivery)


def merge_window_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure date offsets between re-sent and stored events to help size the merge window."""
    data = DataFolder(spark, sf_dir)
    return log.match_date_offsets(data.log, data.delivery)


def late_arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile event arrival delays for each report date."""
    return log.late_arrivals(DataFolder(spark, sf_dir).grown_log)


def event_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect daily volume spikes and drops per app and event type against the preceding week."""
    return log.volume_anomalies(DataFolder(spark, sf_dir).log)


def report_restatement_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchase report rows whose count or revenue is changed by the delivery."""
    data = DataFolder(spark, sf_dir)
    plan = replace(presets.REVENUE_REPORT, measures=(presets.REVENUE,))
    measure_cols = [
        col(version)[measure].alias(f"{version}_{label}")
        for measure, label in zip(plan.measure_names, ("times", "cents"), strict=True)
        for version in ("old", "new")
    ]
    changes = reports.restatements(data.log, data.delivery, plan)
    return changes.select(*plan.dimensions, "change_kind", *measure_cols)


def raw_report_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and reconcile the raw table and report for each event type that has both."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    plans = [
        p for p in data.report_plans if p.event_name not in data.spec.excluded_events
    ]
    table_plans = [plan.table for plan in plans]

    def load_tables() -> None:
        create_raw_tables(warehouse, data.log, table_plans)
        merge_raw_tables(warehouse, data.delivery, table_plans)

    run_concurrently(
        spark, load_tables, lambda: create_reports(warehouse, data.grown_log, plans)
    )
    return reports.reconcile(warehouse, plans)


def backfill_effect_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the country and group ID values that the backfill fills in or overwrites."""
    return reports.backfill_effect(DataFolder(spark, sf_dir).log)
