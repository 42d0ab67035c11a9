"""Flatten nested events into one wide row each, without shuffling."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from eventfold.errors import SpecError
from eventfold.functions.names import quoted
from eventfold.operators.events import filter_events
from eventfold.operators.lookups import Lookups, by_event
from eventfold.plans import TablePlan, TableShape
from eventfold.storage import temporary_folder
from eventfold.storage.layout import unsorted_writer
from eventfold.storage.paths import SharedPath, read_existing
from eventfold.storage.scratch import coalesce_for_write


def select_base_fields(log: DataFrame, shape: TableShape = TableShape()) -> DataFrame:
    """Select the leading and trailing fields common to all event types."""
    fields = TablePlan("any event", shape=shape).base_columns
    return log.select(*[expr(sql).alias(name) for name, sql in fields.items()])


def flatten(log: DataFrame, plan: TablePlan, *extra_cols: Column) -> DataFrame:
    """Return one row per event of the plan's type, with the plan's columns and then `extra_cols`.

    A missing key or an empty slot yields null. The job fails on an invalid cast. It also fails on
    a selected key that is duplicated within an event, unless the plan asks for its first entry.
    """
    with _as_spec_error():
        lookups = Lookups([plan])
        columns = {
            name: expr(sql).alias(name) for name, sql in plan.base_columns.items()
        }
        for name in plan.param_names:
            value = lookups.values[lookups.name_for(plan, name)]
            columns[name] = value.alias(name, metadata=plan.column_metadata(name))
        # Validate in a filter so the check also covers columns that are pruned downstream.
        is_valid = lookups.unless_defective(lit(True))
        events = filter_events(log, plan.event_name).filter(is_valid)
        return events.select(
            *[columns[name] for name in plan.column_names], *extra_cols
        )


def validate_events(log: DataFrame, plan: TablePlan) -> None:
    """Run the validation in `flatten`, reading only the keys and the values whose cast can fail."""
    flatten(log, plan).count()


def flat_schema(log: DataFrame, plan: TablePlan) -> StructType:
    """Return the output schema of `flatten`, for validation before any job runs."""
    exprs = {
        name: f"CAST(NULL AS {p.cast_type})" for name, p in plan.param_columns.items()
    }
    exprs |= plan.base_columns
    with _as_spec_error():
        schema = log.selectExpr(*[exprs[name] for name in plan.column_names]).schema
    named_fields = zip(plan.column_names, schema, strict=True)
    return StructType(
        [
            StructField(n, f.dataType, True, plan.column_metadata(n))
            for n, f in named_fields
        ]
    )


def with_status(log: DataFrame, plan: TablePlan) -> DataFrame:
    """Return the plan's events, still nested, with a `status` showing if `flatten` accepts them."""
    return filter_events(log, plan.event_name).withColumn(
        "status", Lookups([plan]).status()
    )


@contextmanager
def flatten_together(
    log: DataFrame, plans: Sequence[TablePlan]
) -> Iterator[dict[str, DataFrame]]:
    """Flatten multiple event types in one scan of the log, yielding DataFrames keyed by event name.

    Rows are staged in shared storage, partitioned by event type, until the context exits. Each
    consumer reads only its own partition, and an invalid event fails before any consumer runs.
    """
    plans_by_event = {plan.event_name: plan for plan in plans}
    if any(plans_by_event[plan.event_name] != plan for plan in plans):
        raise SpecError("an event type can be flattened by only one plan at a time")
    if not plans_by_event:
        yield {}
        return
    spark, plans = log.sparkSession, list(plans_by_event.values())
    partition_ids = {event_name: i for i, event_name in enumerate(plans_by_event)}
    expressions = dict.fromkeys(
        sql for plan in plans for sql in plan.base_columns.values()
    )
    field_aliases = {sql: f"field_{i}" for i, sql in enumerate(expressions)}
    with _as_spec_error():
        lookups = Lookups(plans)
        wide_df = filter_events(log, *plans_by_event).select(
            *[expr(sql).alias(name) for sql, name in field_aliases.items()],
            *[value.alias(name) for name, value in lookups.values.items()],
            lookups.unless_defective(by_event(partition_ids)).alias("share"),
        )
    with temporary_folder(spark, "flat") as temp_dir:
        unsorted_writer(coalesce_for_write(wide_df), "share").parquet(
            str(temp_dir / "rows")
        )
        dfs_by_event = {}
        for event_name, plan in plans_by_event.items():
            source_cols = {
                name: field_aliases[sql] for name, sql in plan.base_columns.items()
            }
            source_cols |= {
                name: lookups.name_for(plan, name) for name in plan.param_names
            }
            partition_path = temp_dir / "rows" / f"share={partition_ids[event_name]}"
            dfs_by_event[event_name] = _read_event_partition(
                partition_path, wide_df.schema, plan, source_cols
            )
        yield dfs_by_event


def _read_event_partition(
    path: SharedPath,
    staged_schema: StructType,
    plan: TablePlan,
    source_cols: Mapping[str, str],
) -> DataFrame:
    """Read one event type's partition; `source_cols` maps the plan's columns to staged columns."""
    fields = {
        source: StructField(
            source, staged_schema[source].dataType, True, plan.column_metadata(name)
        )
        for name, source in source_cols.items()
    }
    df = read_existing(path.spark, [path], StructType(list(fields.values())))
    return df.selectExpr(
        *[f"{source_cols[name]} AS {quoted(name)}" for name in plan.column_names]
    )


@contextmanager
def _as_spec_error() -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise SpecError(
            f"a field, slot or type does not fit the log: {error}"
        ) from error
