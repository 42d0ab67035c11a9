"""Create one flattened raw table per event type, and merge deliveries into those tables."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from eventfold.functions.names import require_distinct_names
from eventfold.jobs.admission import filter_admissible_rows, filter_unexpired_rows
from eventfold.jobs.identities import lookup_candidate_identities, can_use_index
from eventfold.operators.flatten import flat_schema, flatten_together
from eventfold.operators.matching import find_new_rows
from eventfold.plans import Match, TablePlan
from eventfold.session import map_concurrently
from eventfold.storage import Change, Layout, Load, Table, Warehouse, load_once
from eventfold.storage.loads import commit_pending_load


def raw_layout(plan: TablePlan) -> Layout:
    """Return a date-partitioned layout with the plan's clustering columns."""
    return Layout(cluster=tuple(plan.shape.cluster))


def check_raw_plans(warehouse: Warehouse, plans: Sequence[TablePlan]) -> None:
    """Refuse unsafe or clashing table names, and layouts that cannot be met."""
    require_distinct_names([plan.table_name for plan in plans], "table names")
    for plan in plans:
        table = warehouse.raw(plan.table_name)
        raw_layout(plan).require_columns(plan.column_names, f"table {table}")


def check_new_raw_tables(warehouse: Warehouse, plans: Sequence[TablePlan]) -> None:
    """Validate the plans and check that none of their tables already exist."""
    check_raw_plans(warehouse, plans)
    for plan in plans:
        warehouse.raw(plan.table_name).require_absent()


def store_raw_table(warehouse: Warehouse, flat: DataFrame, plan: TablePlan) -> None:
    """Create or overwrite a raw table with already flattened events."""
    table = warehouse.raw(plan.table_name)
    commit_pending_load(table)
    table.rebuild(filter_admissible_rows(table, flat), raw_layout(plan))


def create_raw_tables(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[TablePlan]
) -> None:
    """Create a raw table for each plan in a single scan of the log, keeping duplicates.

    Nothing is created if a table already exists, the config is invalid or an event is malformed.
    """
    check_new_raw_tables(warehouse, plans)
    rebuild_raw_tables(warehouse, log, plans)


def merge_rows(
    table: Table,
    flat: DataFrame,
    match: Match = Match(),
    load_id: str | None = None,
    stored_days: Collection[date] | None = None,
) -> None:
    """Insert flattened rows that have no match in the table. Existing rows are never updated."""

    def build_inserts() -> Change:
        incoming_df = filter_admissible_rows(table, flat)
        if stored_days is None and can_use_index(table, match):
            existing_df = lookup_candidate_identities(table, incoming_df)
        else:
            existing_df = filter_unexpired_rows(table, table.read(stored_days))
        return Change(find_new_rows(incoming_df, existing_df, match))

    load_once(table, load_id, build_inserts)


def merge_raw_tables(
    warehouse: Warehouse,
    delivery: DataFrame,
    plans: Sequence[TablePlan],
    match: Match = Match(),
    load_id: str | None = None,
    stored_days: Collection[date] | None = None,
) -> None:
    """Validate all target schemas, then insert a delivery's new events into each planned table.

    With a `load_id`, the merge is idempotent: each table is loaded exactly once across restarts.
    Matching on the identity key reads only the weeks of the index that the delivery covers. Other
    matches scan the full table unless `stored_days` limits the partitions, in which case
    duplicates stored under other dates are missed.
    """
    tables = {plan.event_name: warehouse.raw(plan.table_name) for plan in plans}
    if load_id:
        plans = [
            p for p in plans if not Load(tables[p.event_name], load_id).is_finished()
        ]
    for plan in plans:
        tables[plan.event_name].require_fit(flat_schema(delivery, plan))
    with flatten_together(delivery, plans) as flat_dfs:

        def merge_table(event_name: str) -> None:
            merge_rows(
                tables[event_name], flat_dfs[event_name], match, load_id, stored_days
            )

        map_concurrently(warehouse.spark, merge_table, flat_dfs)


def append_raw_tables(
    warehouse: Warehouse,
    delivery: DataFrame,
    plans: Sequence[TablePlan],
    load_id: str | None = None,
) -> None:
    """Append a delivery's events to each planned table without deduplicating."""
    with flatten_together(delivery, plans) as flat_dfs:

        def append_to_table(plan: TablePlan) -> None:
            table = warehouse.raw(plan.table_name)
            load_once(
                table,
                load_id,
                lambda: Change(
                    filter_admissible_rows(table, flat_dfs[plan.event_name])
                ),
            )

        map_concurrently(warehouse.spark, append_to_table, plans)


def rebuild_raw_tables(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[TablePlan]
) -> None:
    """Rebuild raw tables with the planned schemas by flattening their full history again.

    New columns cannot be backfilled with a join, because distinct events can share an identity key.
    """
    with flatten_together(log, plans) as flat_dfs:
        map_concurrently(
            warehouse.spark,
            lambda p: store_raw_table(warehouse, flat_dfs[p.event_name], p),
            plans,
        )
