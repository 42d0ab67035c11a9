"""Migrate a warehouse to a new catalog and configuration."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventfold.jobs.raw import check_raw_plans, store_raw_table
from eventfold.jobs.reports import check_report_plans, store_report
from eventfold.operators.flatten import flat_schema, flatten_together
from eventfold.plans import ReportPlan, TablePlan
from eventfold.session import run_concurrently
from eventfold.storage import Table, Warehouse

CREATED = "created"
REBUILT = "rebuilt"
KEPT = "kept"
RETIRED = "retired"


def migrate(
    warehouse: Warehouse,
    log: DataFrame,
    raw_plans: Sequence[TablePlan],
    report_plans: Sequence[ReportPlan],
) -> dict[tuple[str, str], str]:
    """Create missing tables and rebuild outdated ones in a single pass over the log.

    Returns the action for each (`raw` or `report`, table name). Actions depend only on the stored
    tables and the new plans, so rerunning completes an interrupted migration. All plans are
    validated first, and a failed rebuild leaves the table's data intact. Retired tables are left
    unchanged.
    """
    check_raw_plans(warehouse, raw_plans)
    check_report_plans(warehouse, log, report_plans)
    actions = {("raw", table.name): RETIRED for table in warehouse.tables(["raw_data"])}
    actions |= {
        ("report", table.name): RETIRED for table in warehouse.tables(["report"])
    }
    for plan in raw_plans:
        table, expected = warehouse.raw(plan.table_name), _column_definitions(
            flat_schema(log, plan)
        )
        is_current = (
            table.exists() and _column_definitions(table.definition.schema) == expected
        )
        actions["raw", table.name] = _action(table, is_current)
    for plan in report_plans:
        table = warehouse.report(plan.table_name)
        is_current = table.exists() and table.definition.recipe == plan.recipe
        actions["report", table.name] = _action(table, is_current)

    tables = [plan for plan in raw_plans if actions["raw", plan.table_name] != KEPT]
    reports = [
        plan for plan in report_plans if actions["report", plan.table_name] != KEPT
    ]
    with flatten_together(
        log, [*tables, *[report.table for report in reports]]
    ) as flat:
        tasks = [
            partial(store_raw_table, warehouse, flat[p.event_name], p) for p in tables
        ]
        tasks += [
            partial(store_report, warehouse, flat[p.event_name], p) for p in reports
        ]
        run_concurrently(warehouse.spark, *tasks)
    return actions


def _column_definitions(schema: StructType) -> list[tuple]:
    return [
        (field.name, field.dataType, field.metadata.get("comment")) for field in schema
    ]


def _action(table: Table, is_current: bool) -> str:
    if table.exists():
        return KEPT if is_current else REBUILT
    table.require_absent()
    return CREATED
