"""Create daily reports and refresh their date partitions, reading directly from the event log."""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame

from eventfold.functions.frames import literal_rows
from eventfold.functions.names import require_distinct_names
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.operators.events import filter_by_dates
from eventfold.operators.flatten import flat_schema, flatten, flatten_together
from eventfold.operators.measures import check_measures
from eventfold.operators.report import build_daily_report, is_single_pass
from eventfold.plans import ReportPlan
from eventfold.session import map_concurrently
from eventfold.storage import Layout, Warehouse


def report_layout(plan: ReportPlan) -> Layout:
    """Return a date-partitioned layout with the plan's clustering columns."""
    return Layout(cluster=tuple(plan.cluster))


def check_report_plans(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[ReportPlan]
) -> None:
    """Refuse unsafe or clashing table names, impossible layouts and bad measures."""
    require_distinct_names([plan.table_name for plan in plans], "report names")
    for plan in plans:
        table = warehouse.report(plan.table_name)
        report_layout(plan).require_columns(plan.column_names, f"table {table}")
        check_measures(
            literal_rows(warehouse.spark, [], flat_schema(log, plan.table)), plan
        )


def check_new_reports(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[ReportPlan]
) -> None:
    """Validate the plans and check that none of their reports already exist."""
    check_report_plans(warehouse, log, plans)
    for plan in plans:
        warehouse.report(plan.table_name).require_absent()


def store_report(warehouse: Warehouse, flat: DataFrame, plan: ReportPlan) -> None:
    """Create or overwrite a report from already flattened events."""
    table = warehouse.report(plan.table_name)
    table.rebuild(
        build_daily_report(filter_admissible_rows(table, flat), plan),
        report_layout(plan),
        plan.recipe,
    )


def refresh_report(
    warehouse: Warehouse, flat: DataFrame, plan: ReportPlan, days: Collection[date]
) -> None:
    """Recompute the given date partitions of a report from already flattened events."""
    table = warehouse.report(plan.table_name)
    table.replace_partitions(
        build_daily_report(
            filter_admissible_rows(table, filter_by_dates(flat, days)), plan
        ),
        days,
    )


def create_reports(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[ReportPlan]
) -> None:
    """Create the planned reports in a single scan of the log. Invalid plans fail before any write."""
    check_new_reports(warehouse, log, plans)
    with _flatten_report_inputs(log, plans) as flat_dfs:
        map_concurrently(
            warehouse.spark,
            lambda p: store_report(warehouse, flat_dfs[p.event_name], p),
            plans,
        )


def refresh_reports(
    warehouse: Warehouse,
    log: DataFrame,
    plans: Sequence[ReportPlan],
    days: Collection[date],
) -> None:
    """Overwrite only the given date partitions of each report from the current log.

    No aggregate spans multiple days, so these partitions match a full rebuild. Partitions with no
    events are dropped, and a report whose recomputation fails keeps its existing rows.
    """
    with _flatten_report_inputs(filter_by_dates(log, days), plans) as flat_dfs:
        map_concurrently(
            warehouse.spark,
            lambda p: refresh_report(warehouse, flat_dfs[p.event_name], p, days),
            plans,
        )


def _flatten_report_inputs(
    log: DataFrame, plans: Sequence[ReportPlan]
) -> AbstractContextManager[dict[str, DataFrame]]:
    table_plans = [plan.table.with_base_columns(plan.inputs) for plan in plans]
    if len(plans) == 1 and is_single_pass(plans[0]):
        return nullcontext(
            {
                table_plan.event_name: flatten(log, table_plan)
                for table_plan in table_plans
            }
        )
    return flatten_together(log, table_plans)
