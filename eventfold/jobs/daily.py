"""End-to-end jobs: initialize a warehouse with its first delivery, and backfill missed days."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from eventfold.errors import SpecError
from eventfold.functions.aggregates import total
from eventfold.functions.frames import distinct_values, union_by_name
from eventfold.jobs.raw import (
    check_new_raw_tables,
    merge_raw_tables,
    merge_rows,
    store_raw_table,
)
from eventfold.jobs.reports import (
    check_new_reports,
    refresh_report,
    refresh_reports,
    store_report,
)
from eventfold.operators.events import filter_events
from eventfold.operators.flatten import flatten_together
from eventfold.operators.matching import exclude_self_matches
from eventfold.plans import (
    Match,
    ReportPlan,
    Spec,
    TablePlan,
    plan_raw_tables,
    plan_reports,
)
from eventfold.session import run_concurrently
from eventfold.sources.catalog import find_unknown_keys, read_catalog, write_sorted_csv
from eventfold.storage import (
    Change,
    Layout,
    Load,
    Table,
    Warehouse,
    load_once,
    materialize,
    temporary_folder,
)

LOAD_COUNTS = ("n_delivered", "n_inserted", "raw_rows", "report_times")
_HISTORY_SCHEMA = """load_date DATE, event_name STRING, event_date DATE,
    n_delivered BIGINT, n_inserted BIGINT, raw_rows BIGINT, report_times BIGINT"""


@dataclass(frozen=True)
class RunResult:
    """Result of `run_all`. `created` maps (kind, event type) to its pre-delivery event count."""

    raw_plans: Sequence[TablePlan]
    report_plans: Sequence[ReportPlan]
    created: dict[tuple[str, str], int]
    unknown_keys: DataFrame


def create_all(
    warehouse: Warehouse,
    log: DataFrame,
    raw_plans: Sequence[TablePlan],
    report_plans: Sequence[ReportPlan],
) -> None:
    """Create all flat tables and reports in a single pass over the log."""
    with flatten_together(
        log, _validate_plans(warehouse, log, raw_plans, report_plans)
    ) as flat:
        tasks = [
            partial(store_raw_table, warehouse, flat[p.event_name], p)
            for p in raw_plans
        ]
        tasks += [
            partial(store_report, warehouse, flat[p.event_name], p)
            for p in report_plans
        ]
        run_concurrently(warehouse.spark, *tasks)


def run_all(
    warehouse: Warehouse,
    log: DataFrame,
    delivery: DataFrame,
    catalog_path: str,
    spec: Spec,
    refresh_dates: Collection[date] | None = None,
) -> RunResult:
    """Run `fan_out` for the event types in a catalog file, and write its unknown keys to CSV."""
    catalog = read_catalog(warehouse.spark, catalog_path, empty_keys=True)
    raw_plans = plan_raw_tables(catalog, spec)
    report_plans = plan_reports(catalog, spec)
    created = fan_out(
        warehouse, log, delivery, raw_plans, report_plans, spec.match, refresh_dates
    )
    unknown_keys = find_unknown_keys(catalog, spec)
    write_sorted_csv(unknown_keys, warehouse.listing("unknown_keys"))
    return RunResult(raw_plans, report_plans, created, unknown_keys)


def fan_out(
    warehouse: Warehouse,
    log: DataFrame,
    delivery: DataFrame,
    raw_plans: Sequence[TablePlan],
    report_plans: Sequence[ReportPlan],
    match: Match = Match(),
    refresh_dates: Collection[date] | None = None,
) -> dict[tuple[str, str], int]:
    """Create all flat tables and reports from the log, then update them with a delivery.

    The union of log and delivery is merged into each table, and `refresh_dates` (by default the
    delivery's event dates) are recomputed in each report. Both inputs are read once and validated
    before any table is written. Returns each table's event count before the delivery.
    """
    plans = _validate_plans(warehouse, log, raw_plans, report_plans)
    days = (
        distinct_values(delivery, "event_date")
        if refresh_dates is None
        else refresh_dates
    )
    initial_counts = {}

    with flatten_together(log, plans) as existing, flatten_together(
        delivery, plans
    ) as incoming:

        def run_raw(plan: TablePlan) -> None:
            store_raw_table(warehouse, existing[plan.event_name], plan)
            table = warehouse.raw(plan.table_name)
            initial_counts["raw", plan.event_name] = table.read().count()
            replay_df = exclude_self_matches(existing[plan.event_name], match)
            merge_rows(table, replay_df.unionByName(incoming[plan.event_name]), match)

        def run_report(plan: ReportPlan) -> None:
            store_report(warehouse, existing[plan.event_name], plan)
            report_df = warehouse.report(plan.table_name).read()
            initial_counts["report", plan.event_name] = report_df.agg(
                total(plan.times)
            ).first()[0]
            combined_df = existing[plan.event_name].unionByName(
                incoming[plan.event_name]
            )
            refresh_report(warehouse, combined_df, plan, days)

        tasks = [partial(run_raw, plan) for plan in raw_plans]
        tasks += [partial(run_report, plan) for plan in report_plans]
        run_concurrently(warehouse.spark, *tasks)
    return initial_counts


def catch_up(
    warehouse: Warehouse,
    log: DataFrame,
    backlog: DataFrame,
    raw_plans: Sequence[TablePlan],
    report_plans: Sequence[ReportPlan],
    match: Match = Match(),
) -> Table:
    """Backfill complete arrival days one at a time, as the daily job would have loaded them.

    Each load merges its rows, refreshes the affected report days and is recorded in the returned
    history table. A restart skips recorded loads and resumes the interrupted one.
    """
    history = warehouse.derived("load_history")
    history.declare(StructType.fromDDL(_HISTORY_SCHEMA), Layout("load_date"))
    event_names = {plan.event_name for plan in [*raw_plans, *report_plans]}
    arrival_date = to_date("received_at")

    with temporary_folder(warehouse.spark, "backlog") as folder:
        backlog = materialize(filter_events(backlog, *event_names), folder)
        for load_date in distinct_values(backlog, arrival_date):
            load_id = f"arrived-{load_date}"
            delivery = backlog.filter(arrival_date == load_date)
            if Load(history, load_id).is_finished():
                _require_fully_loaded(history, load_date, delivery)
                continue
            days = distinct_values(delivery, "event_date")
            cumulative_log = log.unionByName(backlog.filter(arrival_date <= load_date))
            run_concurrently(
                warehouse.spark,
                partial(
                    merge_raw_tables, warehouse, delivery, raw_plans, match, load_id
                ),
                partial(refresh_reports, warehouse, cumulative_log, report_plans, days),
            )
            counts = _load_counts(
                warehouse, delivery, raw_plans, report_plans, load_id, days
            )
            history_entry = counts.withColumn("load_date", lit(load_date))
            load_once(history, load_id, partial(Change, history_entry))
    return history


def _validate_plans(
    warehouse: Warehouse,
    log: DataFrame,
    raw_plans: Sequence[TablePlan],
    report_plans: Sequence[ReportPlan],
) -> list[TablePlan]:
    check_new_raw_tables(warehouse, raw_plans)
    check_new_reports(warehouse, log, report_plans)
    return [*raw_plans, *[report.table for report in report_plans]]


def _require_fully_loaded(history: Table, load_date: date, df: DataFrame) -> None:
    (n_loaded,) = history.read([load_date]).agg(total("n_delivered")).first()
    if df.count() > n_loaded:
        raise SpecError(
            f"{load_date} was loaded with only {n_loaded} rows; merge the rest by hand"
        )


def _load_counts(
    warehouse: Warehouse,
    delivered_df: DataFrame,
    raw_plans: Sequence[TablePlan],
    report_plans: Sequence[ReportPlan],
    load_id: str,
    days: Collection[date],
) -> DataFrame:
    count_dfs = [
        delivered_df.select("event_name", "event_date", lit(1).alias("n_delivered"))
    ]
    for plan in raw_plans:
        table = warehouse.raw(plan.table_name)
        keys = [_event_name_column(plan.event_name), "event_date"]
        inserted_df = Load(table, load_id).appended_rows()
        count_dfs.append(inserted_df.select(*keys, lit(1).alias("n_inserted")))
        count_dfs.append(table.read(days).select(*keys, lit(1).alias("raw_rows")))
    for plan in report_plans:
        report = warehouse.report(plan.table_name)
        keys = [_event_name_column(plan.event_name), "event_date"]
        count_dfs.append(
            report.read(days).select(*keys, col(plan.times).alias("report_times"))
        )
    return (
        union_by_name(count_dfs)
        .groupBy("event_name", "event_date")
        .agg(*[total(name).alias(name) for name in LOAD_COUNTS])
        .filter(col("n_delivered") > 0)
    )


def _event_name_column(event_name: str) -> Column:
    return lit(event_name).alias("event_name")
