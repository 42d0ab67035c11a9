"""Skew-resistant operators over each user's ordered events.

A shared ID can account for much of the log. To avoid sending all its rows to one task, rows with
the same timestamp are pre-aggregated and windows run within short time buckets. Only one or two
rows per bucket are then shuffled together to handle bucket boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from eventfold.functions.times import MINUTE, floor_to
from eventfold.operators.joins import salted_join

TIME = "event_timestamp"
TIME_BUCKET_SIZE = 10 * MINUTE


def compute_transitions(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Compute transitions between consecutive rows per key, ordered by timestamp and then label.

    Returns the keys, `label`, `next_label` (null for the last row), `gap` in microseconds and
    `n_steps`, the number of rows making the transition. Duplicate rows produce self-transitions.
    """
    event = struct(TIME, label_col)
    bucket_window = Window.partitionBy(
        *keys, floor_to(col(TIME), TIME_BUCKET_SIZE)
    ).orderBy(TIME, label_col)
    events_df = (
        df.groupBy(*keys, TIME, label_col)
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "next": lead(event).over(bucket_window),
                "opens": row_number().over(bucket_window) == 1,
            }
        )
    )
    is_bucket_end = col("next").isNull()
    key_window = Window.partitionBy(*keys).orderBy(TIME, label_col)
    bucket_ends_df = (
        events_df.filter(col("opens") | is_bucket_end)
        .withColumns({"closes": is_bucket_end, "next": lead(event).over(key_window)})
        .filter("closes")
        .drop("closes")
    )
    next_transition = _transition_struct(
        col("next")[label_col], col("next")[TIME] - col(TIME), lit(1)
    )
    self_transition = _transition_struct(col(label_col), lit(0), col("copies") - 1)
    return (
        events_df.filter(~is_bucket_end)
        .unionByName(bucket_ends_df)
        .select(
            *keys,
            col(label_col).alias("label"),
            inline(array(next_transition, self_transition))
        )
        .filter(col("n_steps") > 0)
    )


def _transition_struct(next_label: Column, gap: Column, n_steps: Column) -> Column:
    return struct(
        next_label.alias("next_label"),
        gap.cast("long").alias("gap"),
        n_steps.cast("long").alias("n_steps"),
    )


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `latest`, the key's last timestamp and value in `right_df` at or before each left row.

    Timestamp ties resolve to the minimum value. Rows with a null join key never match.
    """
    observation = when(
        F.min(value_col).isNotNull(), struct(TIME, F.min(value_col).alias(value_col))
    )
    timeline_df = (
        right_df.select(*keys, TIME, value_col)
        .unionByName(left_df.select(*keys, TIME), allowMissingColumns=True)
        .dropna(subset=list(keys))
        .groupBy(*keys, TIME)
        .agg(observation.alias("latest"))
        .withColumn("slice", floor_to(col(TIME), TIME_BUCKET_SIZE))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        timeline_df.groupBy(*keys, "slice")
        .agg(F.max("latest").alias("latest"))
        .withColumn("latest", F.max("latest").over(preceding_window))
    )
    bucket_window = Window.partitionBy(*keys, "slice").orderBy(asc_nulls_first(TIME))
    latest_df = (
        timeline_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .select(*keys, TIME, F.max("latest").over(bucket_window).alias("latest"))
        .dropna(subset=[TIME, "latest"])
    )
    return salted_join(left_df, latest_df, [*keys, TIME], "left")


def assign_run_numbers(
    intervals_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add a 1-based `run_no` per key, grouping intervals at most `max_gap` apart into one run.

    Intervals have `start_timestamp` and `end_timestamp` and may overlap. Each key is processed in
    a single task, so pass aggregates whose count is bounded by the time range, not raw events.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_timestamp", "end_timestamp")
    max_previous_end = F.max("end_timestamp").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_run = (col("start_timestamp") - max_previous_end <= max_gap).eqNullSafe(
        True
    )
    return intervals_df.withColumn("run_no", (~is_same_run).cast("long")).withColumn(
        "run_no", F.sum("run_no").over(key_window)
    )
