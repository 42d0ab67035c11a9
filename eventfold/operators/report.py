"""Build daily reports: backfill, group by dimensions, then compute counts and measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx, when

from eventfold.functions.names import column
from eventfold.operators.backfill import backfill
from eventfold.operators.flatten import flatten
from eventfold.operators.joins import join_on
from eventfold.operators.measures import (
    build_aggregates,
    check_measures,
    input_name,
    with_inputs,
)
from eventfold.operators.salts import Salts
from eventfold.operators.user_days import (
    UserDayAggregator,
    can_preaggregate,
    has_distinct_values,
)
from eventfold.plans import ReportPlan
from eventfold.plans.spec import USER
from eventfold.storage import materialize, temporary_folder

# Groups with more values than this have their inputs clamped before the exact median is computed.
MAX_PLAIN_MEDIAN_VALUES = 100_000


def build_daily_report(flat_df: DataFrame, plan: ReportPlan) -> DataFrame:
    """Aggregate flattened events into one row per combination of dimensions, including nulls."""
    events_df = flat_df.select(*map(column, plan.inputs))
    if can_preaggregate(plan):
        aggregator = UserDayAggregator(events_df, plan)
        salts = None if is_single_pass(plan) else Salts(events_df, plan.shape.user_day)
        return aggregator.report(aggregator.totals(aggregator.sums(events_df), salts))
    check_measures(events_df, plan)
    backfilled_df = backfill(
        events_df, plan.backfilled, plan.shape.user_day, plan.shape.order
    )
    inputs_df = _clamp_median_inputs(with_inputs(backfilled_df, plan), plan)
    return inputs_df.groupBy(*map(column, plan.dimensions)).agg(
        count(USER).alias(plan.times),
        *[
            agg_expr.alias(m.name)
            for m, agg_expr in zip(plan.measures, build_aggregates(plan), strict=True)
        ],
    )


def build_report_from_log(log: DataFrame, plan: ReportPlan) -> DataFrame:
    """Build a report directly from the nested event log, scanning it only once."""
    flat_df = flatten(log, plan.table).select(*map(column, plan.inputs))
    if is_single_pass(plan):
        return build_daily_report(flat_df, plan)
    check_measures(flat_df, plan)
    with temporary_folder(log.sparkSession, "flat") as temp_dir:
        return materialize(build_daily_report(materialize(flat_df, temp_dir), plan))


def is_single_pass(plan: ReportPlan) -> bool:
    """Return whether pre-aggregation rules out user-day skew, so skew detection can be skipped."""
    return can_preaggregate(plan) and not has_distinct_values(plan)


def _clamp_median_inputs(df: DataFrame, plan: ReportPlan) -> DataFrame:
    """Clamp each median's input to a narrow range guaranteed to contain the middle values.

    Spark's exact median keeps a group's distinct values in memory. Clamping preserves the median
    while leaving only about 1/500 of the values distinct. The range has a 10x safety margin over
    the worst-case error of `percentile_approx`.
    """
    for i, measure in enumerate(plan.measures):
        if measure.func != "median" or measure.distinct:
            continue
        value = col(input_name(i))
        bounds_df = (
            df.groupBy(*map(column, plan.dimensions))
            .agg(
                percentile_approx(value, [0.499, 0.501], 10_000).alias("_bracket"),
                count(value).alias("_values"),
            )
            .filter(col("_values") > MAX_PLAIN_MEDIAN_VALUES)
            .drop("_values")
        )
        low = col("_bracket")[0]
        high = col("_bracket")[1]
        clamped = when(value < low, low).when(value > high, high).otherwise(value)
        joined_df = join_on(df, bounds_df, plan.dimensions, "left")
        df = joined_df.withColumn(input_name(i), clamped).drop("_bracket")
    return df
