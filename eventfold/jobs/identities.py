"""A narrow index of a flat table's event identities, partitioned by the week of their timestamp.

An event can be resent with a different `event_date`, so a merge cannot prune the table's own
partitions. The timestamp is part of the identity, so pruning on it never misses a match. The first
merge builds the index; later merges add any new loads and read only the delivery's weeks.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from eventfold.functions.frames import distinct_values
from eventfold.functions.times import DAY
from eventfold.jobs.admission import filter_unexpired_rows
from eventfold.operators.joins import join_on
from eventfold.plans import Match
from eventfold.plans.spec import EQUALITIES, IDENTITY
from eventfold.storage import Change, Layout, Load, Table, load_once
from eventfold.storage.loads import commit_pending_load, load_ids

_INDEX_COLUMNS = (*IDENTITY, "event_date")


def identity_index(table: Table) -> Table:
    """Return the table's identity index, which may be stale or not exist yet."""
    return table.warehouse.derived(f"{table.name}_identities")


def can_use_index(table: Table, match: Match) -> bool:
    """Return whether `match` uses only indexed columns and requires equal timestamps."""
    has_timestamp_equality = any(
        name == "event_timestamp" and op in EQUALITIES for name, op in match.terms
    )
    has_columns = (
        set(match.columns) <= set(_INDEX_COLUMNS) <= set(table.definition.schema.names)
    )
    return match.connective == "and" and has_timestamp_equality and has_columns


def lookup_candidate_identities(table: Table, delivery: DataFrame) -> DataFrame:
    """Return a superset of the stored identities that share a timestamp with a delivered row."""
    return filter_unexpired_rows(
        table, _current_index(table).read(distinct_values(delivery, _week()))
    )


def _week() -> Column:
    return expr(f"CAST(event_timestamp DIV {7 * DAY} AS INT)")


def _to_index_entries(df: DataFrame) -> DataFrame:
    return df.select(*_INDEX_COLUMNS, _week().alias("week"))


def _current_index(table: Table) -> Table:
    index = identity_index(table)
    loads = load_ids(table)
    folder = table.definition.data_folder
    commit_pending_load(index)
    build_info = (
        json.loads(index.definition.recipe) if index.exists() else {"folder": None}
    )
    if build_info["folder"] != folder:
        build_info = {"folder": folder, "loads": loads}
        index.rebuild(
            _to_index_entries(table.read()), Layout("week"), json.dumps(build_info)
        )
    for load_id in sorted(set(loads) - {*build_info["loads"], *load_ids(index)}):
        load_once(
            index, load_id, partial(_build_index_change, Load(table, load_id), index)
        )
    return index


def _build_index_change(load: Load, index: Table) -> Change:
    days = load.rewritten_partitions()
    if days is None:
        return Change(_to_index_entries(load.appended_rows()))
    table_entries = _to_index_entries(load.table.read(days))
    indexed_entries = index.read(distinct_values(table_entries, "week"))
    return Change(
        join_on(table_entries.distinct(), indexed_entries, _INDEX_COLUMNS, "left_anti")
    )
