"""Load flattened tables, evolving their schemas as the catalog and configuration change.

All events are archived unmodified. A table that is new, has a changed schema or missed some batches
gets the current schema and the batch immediately. Its history is then backfilled from the archive,
a few days after each batch and latest first, so no change stalls the stream. Until a day is
backfilled, it reads as null in new columns, or is missing if a column's type or source changed.

Nested events are written to the archive's daily partitions without a shuffle or sort. Tables that
need the same days backfilled share a single scan.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventfold.errors import SchemaMismatch, SpecError
from eventfold.functions.frames import distinct_values
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.jobs.raw import (
    append_raw_tables,
    check_new_raw_tables,
    check_raw_plans,
    raw_layout,
)
from eventfold.operators.flatten import flat_schema, flatten_together
from eventfold.plans import TablePlan
from eventfold.session import map_concurrently
from eventfold.storage import Change, Load, Table, Warehouse, load_once
from eventfold.storage.loads import commit_pending_load, load_ids
from eventfold.streaming.batches import foreach_batch, previous_load_id
from eventfold.streaming.tables import declare_raw_tables

ARCHIVE = "event_archive"


def follow_catalog(
    events: DataFrame,
    warehouse: Warehouse,
    current_plans: Callable[[], Sequence[TablePlan]],
    days_per_batch: int = 1,
) -> DataStreamWriter:
    """Append to flattened tables, reloading their plans for every batch.

    The job cannot adopt tables with existing history; replay that history through it instead.
    """
    archive = warehouse.derived(ARCHIVE)
    if not archive.exists():
        check_new_raw_tables(warehouse, current_plans())
        archive.declare(events.schema)
    commit_pending_load(archive)
    if not archive.partitions():
        missing = [
            plan
            for plan in current_plans()
            if not warehouse.raw(plan.table_name).exists()
        ]
        declare_raw_tables(warehouse, events, missing)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        plans = current_plans()
        check_raw_plans(warehouse, plans)
        # The archive is written last, so an archived batch is already committed to every table.
        if not Load(archive, load_id).is_finished():
            (archive.records / "begun" / load_id).make_folder()
            map_concurrently(
                warehouse.spark, partial(_evolve_schema, archive, batch, load_id), plans
            )
            append_raw_tables(warehouse, batch, plans, load_id)
            load_once(
                archive,
                load_id,
                lambda: Change(filter_admissible_rows(archive, batch), shuffle=False),
            )
        _backfill_tables(archive, plans, days_per_batch)

    return foreach_batch(events, process_batch)


def backfill_history(warehouse: Warehouse, plans: Sequence[TablePlan]) -> None:
    """Backfill all pending days. The stream must be stopped at a batch boundary."""
    archive = warehouse.derived(ARCHIVE)
    if set((archive.records / "begun").children()) - set(load_ids(archive)):
        raise SpecError(
            "the stream stopped inside a batch; run it again before filling history"
        )
    _backfill_tables(archive, plans, None)


def get_pending_backfill_days(table: Table) -> list[str]:
    """Return the days not yet backfilled with the table's current plan, latest first."""
    files = (table.records / "unfilled").children()
    return (
        json.loads((table.records / "unfilled" / files[-1]).read_text())
        if files
        else []
    )


def _record_pending_days(table: Table, days: Collection[str]) -> None:
    folder = table.records / "unfilled"
    (folder / f"{len(folder.children()):09d}").write_text(
        json.dumps(sorted(days, reverse=True))
    )


def _evolve_schema(
    archive: Table, batch: DataFrame, load_id: str, plan: TablePlan
) -> None:
    table = archive.warehouse.raw(plan.table_name)
    prev_id = previous_load_id(load_id)
    schema_matches = _schema_matches_plan(table, batch, plan)
    missed_batch = (
        Load(archive, prev_id).is_finished() and not Load(table, prev_id).is_finished()
    )
    if missed_batch or not schema_matches:
        # A retried batch may already have been written to the table with the old schema.
        batch_days = map(str, distinct_values(batch, "event_date"))
        _record_pending_days(table, {*archive.partitions(), *batch_days})
    if not schema_matches:
        set_schema = table.redefine if table.exists() else table.declare
        set_schema(flat_schema(batch, plan), raw_layout(plan))


def _backfill_tables(
    archive: Table, plans: Sequence[TablePlan], max_days: int | None
) -> None:
    def get_due_days(plan: TablePlan) -> tuple[str, ...]:
        table = archive.warehouse.raw(plan.table_name)
        days = get_pending_backfill_days(table)[:max_days]
        return (
            tuple(days)
            if days and _schema_matches_plan(table, archive.read([]), plan)
            else ()
        )

    plans_by_days = defaultdict(list)
    for plan, days in zip(
        plans, map_concurrently(archive.spark, get_due_days, plans), strict=True
    ):
        if days:
            plans_by_days[days].append(plan)
    map_concurrently(
        archive.spark,
        lambda days: _backfill_days(archive, plans_by_days[days], days),
        plans_by_days,
    )


def _backfill_days(
    archive: Table, plans: Sequence[TablePlan], days: Sequence[str]
) -> None:
    with flatten_together(archive.read(days), plans) as flat_dfs:

        def backfill_table(plan: TablePlan) -> None:
            table = archive.warehouse.raw(plan.table_name)
            df = filter_admissible_rows(table, flat_dfs[plan.event_name])
            load_once(table, None, lambda: Change(df, replacing=days))
            _record_pending_days(table, get_pending_backfill_days(table)[len(days) :])

        map_concurrently(archive.spark, backfill_table, plans)


def _schema_matches_plan(table: Table, log_df: DataFrame, plan: TablePlan) -> bool:
    if not table.exists():
        return False
    commit_pending_load(table)
    try:
        table.require_fit(flat_schema(log_df, plan))
    except SchemaMismatch:
        return False
    return True
