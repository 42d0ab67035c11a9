"""Join ad taps to their views, regardless of arrival order or lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from eventfold.functions.frames import distinct_values
from eventfold.functions.params import INT_SLOT, STRING_SLOT, param
from eventfold.functions.times import MINUTE, floor_to, utc_date
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.operators.events import filter_events
from eventfold.plans.spec import USER
from eventfold.storage import Change, Layout, Table, load_once
from eventfold.streaming.batches import foreach_materialized_batch

MAX_DELAY = 10 * MINUTE


def pair_taps(events: DataFrame, pairs: Table, seen: Table) -> DataStreamWriter:
    """Join each view to its request's taps in the next ten minutes, and append to `pairs`.

    `seen` stores all views and taps, partitioned by UTC date. A pair is written by the batch that
    completes it, which reads only the partitions for its own and adjacent dates.
    """
    ads_df = (
        filter_events(events, "ad_view", "ad_tap")
        .select(
            "event_name",
            "event_timestamp",
            USER,
            param("requestId", INT_SLOT).alias("request_id"),
            param("adNetwork", STRING_SLOT).alias("ad_network"),
            utc_date(col("event_timestamp")).alias("utc_date"),
        )
        .filter(isnotnull("request_id"))
    )
    seen.declare(ads_df.schema, Layout("utc_date"))
    pairs.declare(
        _join_views_to_taps(seen.read([]), seen.read([])).schema, Layout("utc_date")
    )

    def build_new_pairs(batch_df: DataFrame) -> Change:
        days = distinct_values(batch_df, "utc_date")
        history_df = seen.read(
            {day + timedelta(offset) for day in days for offset in (-1, 0, 1)}
        )
        new_view_pairs_df = _join_views_to_taps(
            batch_df, history_df.unionByName(batch_df)
        )
        return Change(
            new_view_pairs_df.unionByName(_join_views_to_taps(history_df, batch_df))
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_df = filter_admissible_rows(seen, batch_df)
        load_once(pairs, load_id, lambda: build_new_pairs(batch_df))
        load_once(seen, load_id, lambda: Change(batch_df))

    return foreach_materialized_batch(ads_df, process_batch)


def _join_views_to_taps(
    view_source_df: DataFrame, tap_source_df: DataFrame
) -> DataFrame:
    """Join on request id and time bucket; the bucket limits fan-out from reused request ids."""
    event_time = col("event_timestamp")
    time_bucket = floor_to(event_time, MAX_DELAY)
    views_df = filter_events(view_source_df, "ad_view").withColumns(
        {"view_timestamp": event_time, "period": time_bucket}
    )
    taps_df = filter_events(tap_source_df, "ad_tap").select(
        "request_id",
        event_time.alias("tap_timestamp"),
        explode(array(time_bucket, time_bucket - MAX_DELAY)).alias("period"),
    )
    return (
        views_df.join(taps_df, ["request_id", "period"])
        .filter((col("tap_timestamp") - col("view_timestamp")).between(0, MAX_DELAY))
        .select(
            "request_id",
            "view_timestamp",
            "tap_timestamp",
            USER,
            "ad_network",
            "utc_date",
        )
    )
