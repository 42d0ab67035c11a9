"""Maintain a report incrementally, recomputing only the user-days affected by each batch."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eventfold.functions.frames import distinct_values, literal_rows, union_by_name
from eventfold.functions.names import column
from eventfold.jobs.reports import report_layout
from eventfold.operators.joins import join_on
from eventfold.operators.report import is_single_pass
from eventfold.operators.user_days import N_EVENTS, UserDayAggregator
from eventfold.plans import ReportPlan
from eventfold.storage import Change, Layout, Table, Warehouse, load_once


def is_additive(plan: ReportPlan) -> bool:
    """Return whether a user-day's contribution can be subtracted, which rules out e.g. `max`."""
    return is_single_pass(plan) and all(
        m.func in ("sum", "count", "avg") for m in plan.measures
    )


class RunningReport:
    """An incremental report backed by each batch's partial sums per user-day and running totals.

    A late-arriving event can move its user's earlier rows to another group, so each affected
    user-day's old contribution is subtracted from the totals and its new contribution is added.
    """

    def __init__(self, warehouse: Warehouse, plan: ReportPlan) -> None:
        self._plan = plan
        self._report = warehouse.report(plan.table_name)
        self._sums = warehouse.derived(f"{plan.table_name}_report_inputs")
        self._totals = warehouse.derived(f"{plan.table_name}_report_totals")

    def exists(self) -> bool:
        """Return whether the report is maintained incrementally, i.e. its totals table exists."""
        return self._totals.exists()

    def declare(self, input_schema: StructType) -> None:
        """Create empty report and state tables for this flattened event schema, unless they exist."""
        if not self._sums.exists():
            self._report.require_absent()
        empty_df = literal_rows(self._report.spark, [], input_schema)
        aggregator = UserDayAggregator(empty_df, self._plan)
        totals = aggregator.totals(aggregator.sums(empty_df))
        self._sums.declare(
            aggregator.sums(empty_df).schema, Layout(), input_schema.toDDL()
        )
        self._totals.declare(totals.schema)
        layout = report_layout(self._plan)
        recipe = self._plan.recipe
        self._report.declare(aggregator.report(totals).schema, layout, recipe)

    def add(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply a batch of flattened events exactly once per `load_id`."""
        aggregator = self._steps()
        user_day_cols = self._plan.shape.user_day
        days = distinct_values(batch_df, "event_date")
        batch_sums = aggregator.sums(batch_df)
        metric_cols = [
            n
            for n in self._totals.definition.schema.names
            if n not in self._plan.dimensions
        ]

        def build_totals_update() -> Change:
            affected_keys = batch_df.select(*map(column, user_day_cols)).distinct()
            old_sums = join_on(
                self._sums.read(days), affected_keys, user_day_cols, "left_semi"
            )
            retractions = aggregator.totals(aggregator.merge(old_sums)).withColumns(
                {n: -col(n) for n in metric_cols}
            )
            additions = aggregator.totals(
                aggregator.merge(old_sums.unionByName(batch_sums))
            )
            totals = (
                union_by_name([self._totals.read(days), retractions, additions])
                .groupBy(*map(column, self._plan.dimensions))
                .agg(*[F.sum(name).alias(name) for name in metric_cols])
                .filter(col(N_EVENTS) > 0)
            )
            return Change(_cast_to_table_schema(totals, self._totals), replacing=days)

        # Write totals first, so a retry either sees unchanged sums or finds the totals committed.
        load_once(self._totals, load_id, build_totals_update)
        load_once(self._sums, load_id, lambda: Change(batch_sums))
        self._publish(days)

    def recount(self, days: Collection[date]) -> None:
        """Recompute the given days from their remaining partial sums after a deletion."""
        aggregator = self._steps()
        totals = _cast_to_table_schema(
            aggregator.totals(aggregator.merge(self._sums.read(days))), self._totals
        )
        load_once(self._totals, None, lambda: Change(totals, replacing=days))
        self._publish(days)

    def _publish(self, days: Collection[date]) -> None:
        self._report.replace_partitions(
            self._steps().report(self._totals.read(days)), days
        )

    def _steps(self) -> UserDayAggregator:
        empty_df = literal_rows(self._report.spark, [], self._sums.definition.recipe)
        return UserDayAggregator(empty_df, self._plan)


def _cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast to the table's schema, undoing the decimal precision widening caused by `sum`."""
    return df.select(
        *[column(f.name).cast(f.dataType) for f in table.definition.schema]
    )
