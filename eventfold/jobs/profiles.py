"""Maintain one profile per user and app incrementally, without rescanning the log.

Each delivery appends partial profiles and leaves existing rows unchanged. `read_profiles` merges
them on read, so it is always exact. Run `compact_profiles` periodically to keep reads cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from eventfold.functions.aggregates import earliest
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.jobs.maintenance import compact
from eventfold.plans.spec import USER
from eventfold.storage import Change, Layout, Table, load_once
from eventfold.storage.loads import load_ids

KEY = (USER, "id")
ATTRIBUTES = {"country": "geo.country", "version": "app_info.version"}
N_BUCKETS = 16


def create_profiles(table: Table, log: DataFrame, load_id: str = "history") -> None:
    """Store each user's event count, first and last activity and latest attributes per app."""
    table.create(
        _build_profiles(filter_admissible_rows(table, log), 0, load_id),
        Layout("bucket", KEY),
    )


def update_profiles(table: Table, delivery: DataFrame, load_id: str) -> None:
    """Append a delivery's partial profiles, once per `load_id`.

    Each attribute is stored with its timestamp, so a late event cannot overwrite a newer value.
    `first_load` and `last_load` identify the loads that inserted and last updated a profile.
    """

    def build_change() -> Change:
        return Change(
            _build_profiles(
                filter_admissible_rows(table, delivery),
                len(load_ids(table)) + 1,
                load_id,
            )
        )

    load_once(table, load_id, build_change)


def read_profiles(table: Table) -> DataFrame:
    """Return the current profiles, merged to one row per user and app."""
    load_id_columns = {name: col(f"{name}.id") for name in ("first_load", "last_load")}
    return _merge_profiles(table.read()).withColumns(load_id_columns)


def compact_profiles(table: Table) -> None:
    """Compact the table to one row per profile."""
    compact(table, _merge_profiles)


def _build_profiles(events: DataFrame, load_number: int, load_id: str) -> DataFrame:
    timestamp = col("event_timestamp")
    load = struct(lit(load_number).alias("number"), lit(load_id).alias("id"))
    per_event_profiles = events.filter(isnotnull(USER)).select(
        USER,
        "app_info.id",
        pmod(xxhash64(USER), lit(N_BUCKETS)).cast("int").alias("bucket"),
        lit(1).cast("long").alias("n_events"),
        timestamp.alias("first_timestamp"),
        timestamp.alias("last_timestamp"),
        *[col(path).alias(name) for name, path in ATTRIBUTES.items()],
        *[
            when(isnotnull(path), timestamp).alias(f"{name}_at")
            for name, path in ATTRIBUTES.items()
        ],
        load.alias("first_load"),
        load.alias("last_load"),
    )
    return _merge_profiles(per_event_profiles)


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*KEY, "bucket").agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        *[
            earliest(col(name), bitwise_not(f"{name}_at")).alias(name)
            for name in ATTRIBUTES
        ],
        *[F.max(f"{name}_at").alias(f"{name}_at") for name in ATTRIBUTES],
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
