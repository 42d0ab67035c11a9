"""Resolve the backfilled columns, dimensions and measures of each daily report."""

import json
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from eventfold.errors import SpecError
from eventfold.functions.names import require_distinct_names, snake_case
from eventfold.plans.spec import USER, Measure, ReportShape, Spec
from eventfold.plans.tables import TablePlan, plan_events


@dataclass(frozen=True)
class ReportPlan:
    """Defines a daily report over the flattened rows of one event type."""

    table: TablePlan
    dropped_keys: Sequence[str] = ()
    measures: Sequence[Measure] = ()
    shape: ReportShape = ReportShape()

    def __post_init__(self) -> None:
        report_label = f"the report of {self.event_name}"
        missing_cols = [
            name for name in self.inputs if name not in self.table.column_names
        ]
        if missing_cols:
            raise SpecError(
                f"{report_label} needs unknown columns: {', '.join(missing_cols)}"
            )
        if (
            "event_date" not in self.dimensions
            or "event_date" not in self.shape.user_day
        ):
            raise SpecError(
                f"{report_label} must group and back-fill by event_date to be refreshable"
            )
        require_distinct_names(self.column_names, f"column names in {report_label}")

    @property
    def event_name(self) -> str:
        """The event type that the report covers."""
        return self.table.event_name

    @property
    def table_name(self) -> str:
        """The name of the report's output table."""
        return self.table.table_name

    @cached_property
    def recipe(self) -> str:
        """The plan's JSON fingerprint. Plans with the same fingerprint produce the same report."""
        sources = self.table.base_columns | {
            name: (param.key, param.slot, param.cast_type.upper())
            for name, param in self.table.param_columns.items()
        }
        measure_refs = [
            n for m in self.measures for n in (m.source, *re.findall(r"\w+", m.source))
        ]
        used_cols = {
            *self.dimensions,
            *self.shape.user_day,
            *self.shape.order,
            *measure_refs,
        }
        definition = {
            "dimensions": self.dimensions,
            "measures": [astuple(measure) for measure in self.measures],
            "backfill": [
                sorted(used_cols & {*self.backfilled}),
                self.shape.user_day,
                self.shape.order,
            ],
            "sources": {
                name: sources[name] for name in sorted(used_cols & sources.keys())
            },
        }
        return json.dumps(definition)

    @property
    def times(self) -> str:
        """The name of the column that counts events with a non-null user."""
        return f"{self.event_name}_times"

    @cached_property
    def backfilled(self) -> list[str]:
        """The columns backfilled with their earliest value per user-day."""
        return columns_by_prefix(self.table, self.shape.backfill_prefixes)

    @cached_property
    def inputs(self) -> list[str]:
        """The flattened input columns. Measures can use any of them, including dropped keys."""
        base_cols = [*self.shape.fields, USER, *self.shape.user_day, *self.shape.order]
        return list(
            dict.fromkeys([*base_cols, *self.table.param_names, *self.backfilled])
        )

    @cached_property
    def dimensions(self) -> list[str]:
        """The grouping columns: common fields, non-backfilled parameters, then backfilled columns.

        A dropped key removes only the parameter column that exactly matches its snake_case name.
        Columns with a collision suffix and backfilled columns are kept.
        """
        excluded_cols = {*map(snake_case, self.dropped_keys), *self.backfilled}
        param_cols = [
            name for name in self.table.param_names if name not in excluded_cols
        ]
        candidates = dict.fromkeys([*self.shape.fields, *param_cols, *self.backfilled])
        return [name for name in candidates if name not in self.shape.non_dimensions]

    @cached_property
    def measure_names(self) -> list[str]:
        """The event count column name, followed by the configured measure names."""
        return [self.times, *[measure.name for measure in self.measures]]

    @cached_property
    def column_names(self) -> list[str]:
        """The report's column names in output order."""
        return [*self.dimensions, *self.measure_names]

    @cached_property
    def cluster(self) -> list[str]:
        """The clustering columns. A colliding name expands to all of its suffixed variants."""
        unsuffixed_names = {
            name: snake_case(p.key) for name, p in self.table.param_columns.items()
        }
        resolved_cols = []
        for cluster_col in self.shape.cluster:
            variants = [
                name
                for name in self.dimensions
                if unsuffixed_names.get(name) == cluster_col
            ]
            resolved_cols += variants or [cluster_col]
        return resolved_cols


def columns_by_prefix(table_plan: TablePlan, prefixes: Sequence[str]) -> list[str]:
    """Return parameter columns that start with a prefix and base columns that match one exactly."""
    selected_cols = []
    for prefix in prefixes:
        matches = [name for name in table_plan.param_names if name.startswith(prefix)]
        if prefix in table_plan.base_columns:
            matches.append(prefix)
        if not matches:
            raise SpecError(
                f"{prefix!r} selects no column of {table_plan.event_name} to back-fill"
            )
        selected_cols += matches
    return list(dict.fromkeys(selected_cols))


def plan_reports(catalog_df: DataFrame, spec: Spec) -> list[ReportPlan]:
    """Build a plan for each cataloged event type with a report rule, including excluded types."""
    plans = []
    for table_plan in plan_events(catalog_df, spec):
        if rule := spec.reports.get(table_plan.event_name):
            dropped_keys = (*spec.dropped_keys, *rule.dropped_keys)
            plans.append(
                ReportPlan(table_plan, dropped_keys, rule.measures, spec.report_shape)
            )
    return plans
