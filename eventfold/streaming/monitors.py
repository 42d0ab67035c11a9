"""Streaming counts. Each batch is aggregated separately, then upserted into the stored totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, to_date, trunc
from pyspark.sql.streaming import DataStreamWriter

from eventfold.functions.params import explode_params
from eventfold.functions.times import HOUR, floor_to, utc_micros, utc_time
from eventfold.jobs.maintenance import upsert_totals
from eventfold.jobs.raw import merge_rows
from eventfold.plans import Match, Spec
from eventfold.plans.spec import USER
from eventfold.storage import Layout, Table
from eventfold.streaming.batches import foreach_materialized_batch

HOUR_KEY = ("hour_start", "id", "event_name")
PARAM_KEY = ("event_name", "param_key")
N_KEY_BUCKETS = 4


def count_hourly(events: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain counts per UTC hour, app and event type, including events over an hour late."""
    event_time = col("event_timestamp")
    conditions = {
        "n_rows": lit(True),
        "event_times": isnotnull(USER),
        "n_late": utc_micros(col("received_at")) - HOUR > event_time,
    }
    increments_df = events.select(
        utc_time(floor_to(event_time, HOUR)).alias("hour_start"),
        "app_info.id",
        "event_name",
        *[condition.cast("long").alias(name) for name, condition in conditions.items()],
    )

    def aggregate(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*HOUR_KEY).agg(
            *[F.sum(name).alias(name) for name in conditions]
        )
        return totals_df.withColumn("month", _month("hour_start"))

    table.declare(aggregate(increments_df).schema, Layout("month"))
    return foreach_materialized_batch(
        increments_df,
        lambda df, load_id: upsert_totals(table, df, aggregate, load_id),
        aggregate,
    )


def watch_unknown_keys(
    events: DataFrame, spec: Spec, totals: Table, notices: Table
) -> DataStreamWriter:
    """Maintain `totals` of unknown keys per event type, adding a notice when one is first seen."""
    unknown_keys_df = (
        explode_params(events, "event_name", "received_at", slots=())
        .filter(~col("param_key").isin(spec.known_keys))
        .select(*PARAM_KEY, lit(1), "received_at", "received_at")
        .toDF(*PARAM_KEY, "n_entries", "first_received", "last_received")
    )

    def aggregate(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*PARAM_KEY).agg(
            F.sum("n_entries").alias("n_entries"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        return totals_df.withColumn(
            "bucket", pmod(F.hash(*PARAM_KEY), lit(N_KEY_BUCKETS))
        )

    def build_notices(df: DataFrame) -> DataFrame:
        return df.select(
            *PARAM_KEY, "first_received", _month("first_received").alias("month")
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        merge_rows(notices, build_notices(batch_df), Match(PARAM_KEY), load_id)
        upsert_totals(totals, batch_df, aggregate, load_id)

    totals.declare(aggregate(unknown_keys_df).schema, Layout("bucket"))
    notices.declare(build_notices(unknown_keys_df).schema, Layout("month"))
    return foreach_materialized_batch(unknown_keys_df, process_batch, aggregate)


def _month(time_col: str) -> Column:
    return trunc(to_date(time_col), "month")
