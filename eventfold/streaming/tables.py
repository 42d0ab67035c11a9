"""Streaming writers that incrementally update flat tables and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventfold.functions.frames import distinct_values
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.jobs.raw import (
    append_raw_tables,
    check_raw_plans,
    merge_rows,
    raw_layout,
)
from eventfold.jobs.reports import refresh_report, report_layout
from eventfold.jobs.running_report import RunningReport, is_additive
from eventfold.operators.dedupe import deduplicate
from eventfold.operators.events import filter_events
from eventfold.operators.flatten import flat_schema, flatten
from eventfold.operators.report import build_daily_report
from eventfold.plans import ReportPlan, TablePlan
from eventfold.session import map_concurrently
from eventfold.storage import Change, Warehouse, load_once
from eventfold.streaming.batches import foreach_batch, foreach_materialized_batch


def append_to_raw_tables(
    events: DataFrame, warehouse: Warehouse, plans: Sequence[TablePlan]
) -> DataStreamWriter:
    """Append each incoming event to the flat table for its event type."""
    declare_raw_tables(warehouse, events, plans)
    selected_events = filter_events(events, *[plan.event_name for plan in plans])
    return foreach_batch(
        selected_events,
        lambda batch, load_id: append_raw_tables(warehouse, batch, plans, load_id),
    )


def merge_into_raw_table(
    events: DataFrame, warehouse: Warehouse, plan: TablePlan
) -> DataStreamWriter:
    """Deduplicate batches by event identity and insert new events into an existing flat table."""
    table = warehouse.raw(plan.table_name)

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        merge_rows(
            table, deduplicate(batch, ["event_date"]).drop("n_copies"), load_id=load_id
        )

    return foreach_materialized_batch(table.conform(flatten(events, plan)), merge_batch)


def keep_report_current(
    events: DataFrame, warehouse: Warehouse, plan: ReportPlan
) -> DataStreamWriter:
    """Build a report from scratch and update it incrementally.

    If all measures are additive, a batch updates only the user-days it contains. Otherwise, the
    report's input columns are stored by day, and the days affected by a batch are recomputed.
    """
    flattened = flatten(events, plan.table.with_base_columns(plan.inputs))
    report = warehouse.report(plan.table_name)
    if is_additive(plan):
        running_report = RunningReport(warehouse, plan)
        running_report.declare(flattened.schema)
        return foreach_materialized_batch(
            flattened,
            lambda batch, load_id: running_report.add(
                filter_admissible_rows(report, batch), load_id
            ),
        )

    inputs = warehouse.derived(f"{plan.table_name}_report_inputs")
    if not inputs.exists():
        report.require_absent()
        inputs.declare(flattened.schema)
    report.declare(
        build_daily_report(inputs.read([]), plan).schema,
        report_layout(plan),
        plan.recipe,
    )

    def refresh_affected_days(batch: DataFrame, load_id: str) -> None:
        load_once(
            inputs, load_id, lambda: Change(filter_admissible_rows(inputs, batch))
        )
        days = distinct_values(batch, "event_date")
        refresh_report(warehouse, inputs.read(days), plan, days)

    return foreach_materialized_batch(flattened, refresh_affected_days)


def declare_raw_tables(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[TablePlan]
) -> None:
    """Create missing tables as empty tables, and raise if an existing one has a schema mismatch."""
    check_raw_plans(warehouse, plans)

    def declare_table(plan: TablePlan) -> None:
        table = warehouse.raw(plan.table_name)
        schema = flat_schema(log, plan)
        table.declare(schema, raw_layout(plan))
        table.require_fit(schema)

    map_concurrently(warehouse.spark, declare_table, plans)
