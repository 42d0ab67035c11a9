"""Enforce a retention period on raw tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql.functions import col

from eventfold.errors import SpecError
from eventfold.jobs.admission import last_expired_day, advance_retention_cutoff
from eventfold.jobs.identities import identity_index
from eventfold.jobs.maintenance import remove_rows
from eventfold.session import map_concurrently
from eventfold.storage import Change, Table, load_once


def expire_days(tables: Sequence[Table], keep_days: int, as_of_date: date) -> None:
    """Drop partitions dated `keep_days` or more before `as_of_date`, and prevent reloading them.

    The cutoff is persisted before any deletion, so merges respect it even if the job is
    interrupted, and a rerun completes the cleanup. Retained partitions are not rewritten.
    """
    if keep_days < 1:
        raise SpecError(f"a retention period must be at least one day, not {keep_days}")
    for table in tables:
        advance_retention_cutoff(table, as_of_date - timedelta(keep_days))
    if tables:
        map_concurrently(tables[0].spark, _remove_expired, tables)


def _remove_expired(table: Table) -> None:
    cutoff = last_expired_day(table)

    def build_partition_deletes() -> Change:
        expired_days = [
            day for day in map(date.fromisoformat, table.partitions()) if day <= cutoff
        ]
        return Change(table.read([]), replacing=expired_days)

    load_once(table, None, build_partition_deletes)
    if (index := identity_index(table)).exists():
        is_expired = col("event_date") <= cutoff
        remove_rows(
            index, lambda df: df.filter(is_expired), lambda df: df.filter(~is_expired)
        )
