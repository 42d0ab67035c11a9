"""Audit the catalog and configuration against the events that apps actually send."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    when,
)

from eventfold.functions.aggregates import total
from eventfold.functions.frames import literal_rows, union_by_name
from eventfold.functions.params import by_slot, explode_first_params, has_value
from eventfold.plans import Spec, plan_raw_tables
from eventfold.plans.spec import USER
from eventfold.plans.tables import is_valid_catalog_line
from eventfold.sources.catalog import CATALOG_COLUMNS, discover_catalog


def unknown_key_usage(log: DataFrame, catalog: DataFrame, spec: Spec) -> DataFrame:
    """Summarize usage of each parameter key not in the spec, and flag those in the catalog."""
    usage = (
        explode_first_params(log, ~col("param_key").isin(spec.known_keys))
        .groupBy("param_key")
        .agg(
            count("*").alias("n_events"),
            count_distinct("event_name").alias("n_event_types"),
            count_distinct(USER).alias("n_users"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    catalog_keys = catalog.select("param_key", lit(True).alias("in_catalog")).distinct()
    return usage.join(catalog_keys, "param_key", "left").fillna(False)


def catalog_drift(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each (event type, key, slot) as `missing`, `stale` or `listed` in the catalog."""
    catalog_entries = catalog.filter(is_valid_catalog_line()).select(
        *CATALOG_COLUMNS, lit(1).alias("n_lines")
    )
    status = (
        when(col("n_lines") == 0, "missing")
        .when(col("n_entries") == 0, "stale")
        .otherwise("listed")
    )
    return (
        union_by_name(
            [
                catalog_entries,
                discover_catalog(log).select(*CATALOG_COLUMNS, "n_entries"),
            ]
        )
        .groupBy(*CATALOG_COLUMNS)
        .agg(total("n_lines").alias("n_lines"), total("n_entries").alias("n_entries"))
        .withColumn("status", status)
    )


def schema_changes(
    old_catalog: DataFrame, new_catalog: DataFrame, spec: Spec
) -> DataFrame:
    """Return the flat-table columns that a new catalog would add, rename or remove."""
    old_names, new_names = (
        {
            (plan.event_name, source.key, source.slot): name
            for plan in plan_raw_tables(catalog, spec)
            for name, source in plan.param_columns.items()
        }
        for catalog in (old_catalog, new_catalog)
    )
    changed_keys = [
        key for key in old_names | new_names if old_names.get(key) != new_names.get(key)
    ]
    changes = [(*key, old_names.get(key), new_names.get(key)) for key in changed_keys]
    schema = ", ".join(
        f"{name} STRING" for name in (*CATALOG_COLUMNS, "old_name", "new_name")
    )
    return literal_rows(old_catalog.sparkSession, changes, schema)


def slot_mismatch_counts(log: DataFrame, catalog: DataFrame, spec: Spec) -> DataFrame:
    """Count values that are read, lost to a slot mismatch, or empty, per allowed catalog key."""
    is_allowed = col("param_key").isin(list(spec.allowed_keys))
    expected_slots = (
        catalog.filter(is_valid_catalog_line() & is_allowed)
        .groupBy("event_name", "param_key")
        .agg(max_by("value_type", "line_no").alias("value_type"))
    )
    counts = (
        explode_first_params(log, is_allowed)
        .groupBy("event_name", "param_key")
        .agg(
            count("*").alias("n_events"),
            count_if(has_value(col("value"))).alias("n_sent"),
            by_slot(lambda slot: [count(f"value.{slot}").alias("n_read")]).alias(
                "slots"
            ),
        )
        .select("event_name", "param_key", "n_events", "n_sent", inline("slots"))
    )
    return (
        expected_slots.join(counts, list(CATALOG_COLUMNS), "left")
        .fillna(0)
        .select(
            *CATALOG_COLUMNS,
            "n_events",
            "n_read",
            (col("n_sent") - col("n_read")).alias("n_lost"),
            (col("n_events") - col("n_sent")).alias("n_empty"),
        )
    )
