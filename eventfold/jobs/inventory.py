"""Profile the stored tables. Each summary unions narrow projections and aggregates them once."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
)

from eventfold.functions.frames import literal_rows, union_by_name
from eventfold.functions.names import column
from eventfold.plans import ReportPlan, TablePlan
from eventfold.plans.spec import USER
from eventfold.session import map_concurrently
from eventfold.storage import Warehouse

Plan = TablePlan | ReportPlan


def union_planned_tables(
    warehouse: Warehouse,
    plans: Sequence[Plan],
    schema: str,
    select_columns: Callable[[Plan], Sequence[str | Column]],
) -> DataFrame:
    """Union the planned tables or reports, each projected to `event_name` plus `select_columns`.

    `schema` declares the selected columns, so the result has them even when `plans` is empty.
    """
    empty_df = literal_rows(warehouse.spark, [], f"event_name STRING, {schema}")

    def read_projection(plan: Plan) -> DataFrame:
        get_table = warehouse.report if isinstance(plan, ReportPlan) else warehouse.raw
        df = get_table(plan.table_name).read()
        return df.select(lit(plan.event_name), *select_columns(plan)).toDF(
            *empty_df.columns
        )

    return union_by_name(
        [empty_df, *map_concurrently(warehouse.spark, read_projection, plans)]
    )


def column_profile(warehouse: Warehouse, plans: Sequence[TablePlan]) -> DataFrame:
    """Return the source and row, non-null and distinct counts per flat table parameter column."""
    column_metadata = literal_rows(
        warehouse.spark,
        [
            (plan.event_name, column_no, name, source.key, source.slot)
            for plan in plans
            for column_no, (name, source) in enumerate(
                plan.param_columns.items(), start=1
            )
        ],
        "event_name STRING, column_no INT, column_name STRING, param_key STRING, value_type STRING",
    )

    def unpivot_params(plan: TablePlan) -> list[Column]:
        # Add zero to normalize -0.0 to 0.0, since they would cast to different strings.
        values = [
            (
                column(name) + 0
                if source.cast_type.upper() in ("DOUBLE", "FLOAT")
                else column(name)
            )
            for name, source in plan.param_columns.items()
        ]
        return [posexplode(array(*[value.cast("string") for value in values]))]

    counts = (
        union_planned_tables(
            warehouse, plans, "place INT, value STRING", unpivot_params
        )
        .groupBy("event_name", (col("place") + 1).alias("column_no"))
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_filled"),
            count_distinct("value").alias("n_distinct"),
        )
    )
    return column_metadata.join(counts, ["event_name", "column_no"], "left").fillna(0)


def day_profile(warehouse: Warehouse, plans: Sequence[TablePlan]) -> DataFrame:
    """Return `n_rows`, `n_user_rows`, `n_users` and `n_param_values` per flat table and day."""

    def select_columns(plan: TablePlan) -> list[str | Column]:
        non_null_flags = [
            column(name).isNotNull().cast("int") for name in plan.param_names
        ]
        return ["event_date", USER, reduce(operator.add, non_null_flags, lit(0))]

    return (
        union_planned_tables(
            warehouse,
            plans,
            f"event_date DATE, {USER} STRING, n_filled INT",
            select_columns,
        )
        .groupBy("event_name", "event_date")
        .agg(
            count("*").alias("n_rows"),
            count(USER).alias("n_user_rows"),
            count_distinct(USER).alias("n_users"),
            F.sum("n_filled").alias("n_param_values"),
        )
    )


def report_day_totals(warehouse: Warehouse, plans: Sequence[ReportPlan]) -> DataFrame:
    """Return the total event count, `report_times`, per report and day."""
    schema = "event_date DATE, times BIGINT"
    return (
        union_planned_tables(
            warehouse, plans, schema, lambda plan: ["event_date", plan.times]
        )
        .groupBy("event_name", "event_date")
        .agg(F.sum("times").alias("report_times"))
    )


def report_cells(warehouse: Warehouse, plans: Sequence[ReportPlan]) -> DataFrame:
    """Unpivot all reports into long format, with one row per report row and measure.

    `dims` lists the row's non-null parameter dimensions as `name=value`, sorted by name.
    """

    def unpivot_measures(plan: ReportPlan) -> list[str | Column]:
        params = sorted(set(plan.dimensions) & set(plan.table.param_names))
        dims = [concat(lit(f"{name}="), column(name).cast("string")) for name in params]
        measures = [
            struct(
                lit(name).alias("measure"), column(name).cast("double").alias("amount")
            )
            for name in plan.measure_names
        ]
        common_columns = ["event_date", "id", "platform", "country"]
        return [*common_columns, concat_ws(";", *dims), inline(array(*measures))]

    schema = "event_date DATE, id STRING, platform STRING, country STRING, dims STRING"
    return union_planned_tables(
        warehouse, plans, f"{schema}, measure STRING, amount DOUBLE", unpivot_measures
    )
