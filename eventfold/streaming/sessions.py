"""An incrementally maintained session table in which late events extend and merge sessions.

The table is an append-only changelog: a batch writes a row with `sign` -1 for each session it
replaces, and one with +1 for each new session. `read_sessions` collapses these rows on read, and
`compact_sessions` collapses them in storage.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from eventfold.analytics.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    aggregate_partial_sessions,
)
from eventfold.functions.aggregates import count_events_of_type
from eventfold.functions.frames import distinct_values, union_by_name
from eventfold.functions.times import DAY, utc_date
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.jobs.maintenance import compact
from eventfold.operators.events import user_events
from eventfold.operators.joins import join_on
from eventfold.plans.spec import INSTALLATION
from eventfold.storage import Change, Layout, Table, load_once
from eventfold.streaming.batches import foreach_materialized_batch

# The few sessions longer than a day get their own partition, so batches need not scan for them.
LONG_SESSIONS_PARTITION = date.max


def keep_sessions(
    events: DataFrame, table: Table, gap: int = SESSION_GAP
) -> DataStreamWriter:
    """Maintain all sessions, including open ones, partitioned by the UTC date of their last event.

    Each batch reads the partitions near its events and recomputes only the affected installations.
    """

    def sessionize(batch: DataFrame) -> DataFrame:
        n_ad_views = count_events_of_type("ad_view").alias("n_ad_views")
        return _to_changelog_rows(aggregate_partial_sessions(batch, gap, n_ad_views))

    def build_change(partials: DataFrame) -> Change:
        partials = filter_admissible_rows(table, partials)
        first = col("start_timestamp") - gap
        last = col("end_timestamp") + gap + DAY
        days = distinct_values(
            partials, explode(sequence(utc_date(first), utc_date(last)))
        )
        installations = partials.select(*INSTALLATION).distinct()
        existing = _collapse_versions(
            join_on(
                table.read([*days, LONG_SESSIONS_PARTITION]),
                installations,
                INSTALLATION,
                "left_semi",
            )
        )
        merged = merge_partial_sessions(
            union_by_name([existing, partials]),
            gap,
            F.sum("n_ad_views").alias("n_ad_views"),
        )
        retractions = existing.withColumn("sign", -col("sign"))
        return Change(
            _collapse_versions(
                union_by_name(
                    [retractions, _to_changelog_rows(merged.drop("session_no"))]
                )
            )
        )

    projected = user_events(events).select(
        *INSTALLATION, "event_timestamp", "event_name"
    )
    table.declare(sessionize(projected).schema, Layout("end_date"))
    return foreach_materialized_batch(
        projected,
        lambda partials, load_id: load_once(
            table, load_id, lambda: build_change(partials)
        ),
        sessionize,
    )


def read_sessions(table: Table) -> DataFrame:
    """Return the current version of each session."""
    return _collapse_versions(table.read()).drop("sign", "end_date")


def compact_sessions(table: Table) -> None:
    """Remove superseded session versions from the table's files."""
    compact(table, _collapse_versions)


def _to_changelog_rows(sessions: DataFrame) -> DataFrame:
    start = col("start_timestamp")
    end = col("end_timestamp")
    partition_date = when(end - start > DAY, lit(LONG_SESSIONS_PARTITION)).otherwise(
        utc_date(end)
    )
    return sessions.withColumns(
        {"end_date": partition_date, "sign": lit(1).cast("long")}
    )


def _collapse_versions(versions: DataFrame) -> DataFrame:
    grouped = versions.groupBy(*versions.drop("sign").columns)
    return grouped.agg(F.sum("sign").alias("sign")).filter("sign <> 0")
