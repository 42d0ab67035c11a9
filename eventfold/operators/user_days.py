"""Compute reports from partial aggregates per user-day to avoid shuffling individual events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, try_divide, when
from pyspark.sql.types import DoubleType

from eventfold.functions.aggregates import sortable_struct
from eventfold.functions.names import column
from eventfold.operators.backfill import propagate_first_values
from eventfold.operators.measures import (
    build_aggregates,
    check_measures,
    input_name,
    with_inputs,
)
from eventfold.operators.salts import Salts
from eventfold.plans import Measure, ReportPlan
from eventfold.plans.spec import USER

# The partial aggregates that each function decomposes into, and the functions that merge them.
_PARTIAL_AGGREGATES = {
    "sum": ("sum", "count"),
    "avg": ("sum", "count"),
    "count": ("count",),
    "min": ("min",),
    "max": ("max",),
}
_MERGE_FUNCTIONS = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}

N_EVENTS = "_count_events"
_N_WITH_USER = "_count_times"


def can_preaggregate(plan: ReportPlan) -> bool:
    """Return whether every measure can be partially aggregated before backfilling."""
    return all(
        m.source in {*plan.inputs} - {*plan.backfilled}
        and (m.distinct or m.func in _PARTIAL_AGGREGATES)
        for m in plan.measures
    )


def counts_user_days(plan: ReportPlan, measure: Measure) -> bool:
    """Return whether the measure is a distinct user count that reduces to counting user-days."""
    is_distinct_user_count = measure == Measure(
        USER, measure.name, "count", distinct=True
    )
    return is_distinct_user_count and set(plan.shape.user_day) - set(
        plan.dimensions
    ) == {USER}


def has_distinct_values(plan: ReportPlan) -> bool:
    """Return whether pre-aggregation must preserve the distinct input values of any measure."""
    return any(m.distinct and not counts_user_days(plan, m) for m in plan.measures)


class UserDayAggregator:
    """Aggregates flattened events in stages: `sums`, optionally `merge`, `totals`, `report`."""

    def __init__(self, flat_df: DataFrame, plan: ReportPlan) -> None:
        self._plan = plan
        self._types = check_measures(flat_df, plan)
        user_day_keys = plan.shape.user_day
        indexed_measures = list(enumerate(plan.measures))
        self._filled = [name for name in plan.backfilled if name not in user_day_keys]
        other_dimensions = [
            name
            for name in plan.dimensions
            if name not in (*user_day_keys, *self._filled)
        ]
        self._keys = [*user_day_keys, *other_dimensions]
        if has_distinct_values(plan):
            self._keys += [input_name(i) for i, m in indexed_measures if m.distinct]
        self._parts = {N_EVENTS: ("count", lit(1)), _N_WITH_USER: ("count", col(USER))}
        for i, measure in indexed_measures:
            value = col(input_name(i))
            if measure.func == "avg" and isinstance(self._types[i], DoubleType):
                value = value.cast("double")
            for func in () if measure.distinct else _PARTIAL_AGGREGATES[measure.func]:
                self._parts[f"_{func}_{i}"] = (func, value)

    def sums(self, flat_df: DataFrame) -> DataFrame:
        """Pre-aggregate events by user-day and non-backfilled dimensions.

        Each backfill column holds a struct of its earliest value and that value's sort keys.
        """
        order_cols = [column(name) for name in self._plan.shape.order]
        first_values = [
            F.min(sortable_struct(column(name), *order_cols)).alias(name)
            for name in self._filled
        ]
        partial_aggs = [
            call_function(*agg_spec).alias(name)
            for name, agg_spec in self._parts.items()
        ]
        inputs_df = with_inputs(
            flat_df.select(*map(column, self._plan.inputs)), self._plan
        )
        return inputs_df.groupBy(*map(column, self._keys)).agg(
            *first_values, *partial_aggs
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates computed from separate batches of events."""
        first_values = [F.min(column(name)).alias(name) for name in self._filled]
        return partials_df.groupBy(*map(column, self._keys)).agg(
            *first_values, *self._merged_parts()
        )

    def totals(self, partials_df: DataFrame, salts: Salts | None = None) -> DataFrame:
        """Backfill the partial aggregates and roll them up to the report's dimensions.

        Unless distinct values are preserved, a user-day has no more rows than that day's report.
        """
        plan = self._plan
        if len(self._keys) == len(plan.shape.user_day):
            backfilled_df = partials_df.withColumns(
                {name: column(name)["value"] for name in self._filled}
            )
        else:
            backfilled_df = propagate_first_values(
                partials_df, self._filled, plan.shape.user_day, salts
            )
        distinct_aggs = [
            (agg_expr if has_distinct_values(plan) else count(USER)).alias(
                f"_distinct_{i}"
            )
            for i, agg_expr in enumerate(build_aggregates(plan))
            if plan.measures[i].distinct
        ]
        return backfilled_df.groupBy(*map(column, plan.dimensions)).agg(
            *self._merged_parts(), *distinct_aggs
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        """Compute the final measures and select the report's output columns."""
        measure_cols = [col(_N_WITH_USER).alias(self._plan.times)]
        for i, measure in enumerate(self._plan.measures):
            if measure.distinct:
                value = col(f"_distinct_{i}")
            elif measure.func == "avg":
                value = try_divide(f"_sum_{i}", f"_count_{i}")
            elif measure.func == "sum":
                value = when(col(f"_count_{i}") > 0, col(f"_sum_{i}"))
            else:
                value = col(f"_{measure.func}_{i}")
            measure_cols.append(value.cast(self._types[i]).alias(measure.name))
        return totals_df.select(*map(column, self._plan.dimensions), *measure_cols)

    def _merged_parts(self) -> list[Column]:
        return [
            call_function(_MERGE_FUNCTIONS[func], col(name)).alias(name)
            for name, (func, _) in self._parts.items()
        ]
