"""Audit the event log for defects, key collisions, late-arriving data and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_diff,
    flatten,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
    transform,
    unhex,
)

from eventfold.functions.frames import union_by_name
from eventfold.functions.params import (
    DOUBLE_SLOT,
    KEYS,
    SLOTS,
    keys_except,
    has_duplicate_key,
)
from eventfold.functions.times import utc_date, utc_micros, cross_join_calendar
from eventfold.operators.dedupe import has_identity
from eventfold.operators.events import with_app_id
from eventfold.operators.joins import join_on
from eventfold.operators.matching import prune_to_delivery_hours
from eventfold.plans.spec import IDENTITY
from eventfold.sources.log import checked_log
from eventfold.storage import materialize

BASELINE_DAYS = 7


def count_defects(events: DataFrame) -> DataFrame:
    """Count rows with each defect that affects flattening or merging, per event type and day."""
    event_time = col("event_timestamp")
    defects = {
        "n_null_identity": ~has_identity(),
        "n_no_params": coalesce(array_size(KEYS), lit(0)) == 0,
        "n_null_key": array_size(keys_except([])) < array_size(array_distinct(KEYS)),
        "n_repeated_key": has_duplicate_key(),
        "n_future": event_time > utc_micros(col("received_at")),
        "n_off_date": F.abs(date_diff(utc_date(event_time), "event_date")) > 1,
    }
    return (
        with_app_id(checked_log(events))
        .withColumns(defects)
        .groupBy("event_name", "event_date")
        .agg(
            count("*").alias("n_rows"),
            *[count_if(name).alias(name) for name in defects]
        )
    )


def identity_collisions(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Find duplicate identity keys. Multiple payloads mean a merge would conflate distinct events.

    Events are scanned once, and only the SHA-256 of each parameter list is shuffled. Rows are
    aggregated by payload and then by identity, as two distinct counts would triple every row.
    """
    tagged_dfs = [
        log.withColumn("is_new", lit(False)),
        batch.withColumn("is_new", lit(True)),
    ]
    events = with_app_id(union_by_name(tagged_dfs)).filter(has_identity())
    all_dates = array_distinct(flatten(collect_set("dates")))
    return (
        events.select(
            *IDENTITY, "event_date", "is_new", _payload_digest().alias("payload")
        )
        .groupBy(*IDENTITY, "payload")
        .agg(
            count_if(~col("is_new")).alias("n_log"),
            count_if("is_new").alias("n_increment"),
            sort_array(collect_set("event_date")).alias("dates"),
        )
        .groupBy(*IDENTITY)
        .agg(
            F.sum("n_log").alias("n_log"),
            F.sum("n_increment").alias("n_increment"),
            size(all_dates).cast("long").alias("n_dates"),
            count("*").alias("n_payloads"),
        )
        .filter(col("n_log") + col("n_increment") > 1)
    )


def _payload_digest() -> Column:
    def normalize_entry(entry: Column) -> Column:
        slots = {slot: entry.value[slot] for slot in SLOTS}
        # Add zero to normalize -0.0 to 0.0, since the two serialize differently.
        slots[DOUBLE_SLOT] += 0.0
        return struct(
            entry.key.alias("key"), *[v.alias(slot) for slot, v in slots.items()]
        )

    sorted_params = sort_array(
        transform(coalesce("event_params", array()), normalize_entry)
    )
    return unhex(sha2(to_json(sorted_params), 256))


def match_date_offsets(log: DataFrame, batch: DataFrame) -> DataFrame:
    """Count incoming rows by event type and `days_apart` from their nearest stored duplicate.

    A merge restricted to the batch's own dates would reinsert rows with a nonzero offset.
    """
    stored, incoming = (with_app_id(df).filter(has_identity()) for df in (log, batch))
    dates = collect_set("event_date").alias("dates")
    stored_dates = (
        prune_to_delivery_hours(stored, incoming).groupBy(*IDENTITY).agg(dates)
    )
    day_offsets = transform("dates", lambda day: F.abs(date_diff("event_date", day)))
    return (
        incoming.groupBy(*IDENTITY, "event_date")
        .count()
        .join(stored_dates, list(IDENTITY))
        .groupBy("event_name", array_min(day_offsets).alias("days_apart"))
        .agg(F.sum("count").alias("n_rows"))
    )


def late_arrivals(log: DataFrame) -> DataFrame:
    """Count rows by app, event date and arrival lag in days, with the cumulative share received."""
    day_window = Window.partitionBy("id", "event_date")
    lag = date_diff(to_date("received_at"), "event_date").alias("lag_days")
    share = F.sum("n_rows").over(day_window.orderBy("lag_days")) / F.sum("n_rows").over(
        day_window
    )
    counts = log.groupBy("app_info.id", "event_date", lag).agg(
        count("*").alias("n_rows")
    )
    return counts.withColumn("share_arrived", share)


def volume_anomalies(log: DataFrame, tolerance: float = 5) -> DataFrame:
    """Compare daily counts per app and event type with the median of the previous seven days.

    A day is flagged when it deviates by more than `tolerance` times that week's median absolute
    deviation (MAD), using a minimum MAD of 1.
    """
    series_keys = ["id", "event_name"]
    counts = materialize(
        with_app_id(log)
        .groupBy(*series_keys, "event_date")
        .agg(count("*").alias("n_rows"))
    )
    date_spine = cross_join_calendar(counts.select(*series_keys).distinct(), counts)
    baseline_window = (
        Window.partitionBy(*series_keys)
        .orderBy("event_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )

    def array_median(values: Column) -> Column:
        return sort_array(values)[BASELINE_DAYS // 2]

    def abs_deviation(n_rows: Column) -> Column:
        return F.abs(n_rows - col("baseline"))

    threshold = tolerance * greatest("spread", lit(1))
    return (
        join_on(date_spine, counts, [*series_keys, "event_date"], "left")
        .fillna({"n_rows": 0})
        .withColumn("week", collect_list("n_rows").over(baseline_window))
        .filter(size("week") == BASELINE_DAYS)
        .withColumn("baseline", array_median(col("week")))
        .withColumn("spread", array_median(transform("week", abs_deviation)))
        .withColumn("is_anomaly", abs_deviation(col("n_rows")) > threshold)
        .drop("week")
    )
