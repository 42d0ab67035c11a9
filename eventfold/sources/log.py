"""Schema and I/O for the nested event log, which has one row per uploaded event of any type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from eventfold.functions.frames import require_same_columns, union_by_name
from eventfold.operators.events import exclude_event_types
from eventfold.plans import Spec


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()
_PARAM_VALUE_SCHEMA = _struct(
    string_value=_STRING, int_value=LongType(), double_value=DoubleType()
)

LOG_SCHEMA = _struct(
    event_date=DateType(),
    event_timestamp=LongType(),
    event_name=_STRING,
    user_pseudo_id=_STRING,
    platform=_STRING,
    app_info=_struct(id=_STRING, version=_STRING),
    geo=_struct(country=_STRING, city=_STRING),
    device=_struct(
        mobile_brand_name=_STRING, mobile_model_name=_STRING, language=_STRING
    ),
    event_params=ArrayType(_struct(key=_STRING, value=_PARAM_VALUE_SCHEMA)),
    received_at=TimestampNTZType(),
)
REQUIRED_FIELDS = ("event_date", "event_timestamp", "event_name", "received_at")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet event log using `LOG_SCHEMA`."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_SCHEMA.names)


def open_log(spark: SparkSession, source: str) -> DataFrame:
    """Read a log from a Parquet path or `table:<name>`. Schema validation allows extra fields."""
    table_name = source.removeprefix("table:")
    log = (
        spark.read.parquet(source) if table_name == source else spark.table(table_name)
    )
    require_same_columns(
        log.schema, LOG_SCHEMA, "the event log schema", allow_more=True
    )
    return log


def checked_log(rows: DataFrame) -> DataFrame:
    """Validate `rows` against `LOG_SCHEMA` and align field order. A mismatch raises with a diff."""
    require_same_columns(rows.schema, LOG_SCHEMA, "the event log schema")
    log = rows.select(*LOG_SCHEMA.names)
    # Reordering nested fields rebuilds every entry, so skip it when the order already matches.
    return (
        log
        if log.schema.simpleString() == LOG_SCHEMA.simpleString()
        else log.to(LOG_SCHEMA)
    )


def stage_log(path: str, spec: Spec, *batches: DataFrame) -> None:
    """Write nested events partitioned by name and date, so downstream jobs can prune partitions.

    Event types with neither a flat table nor a report are filtered out.
    """
    unused_types = [name for name in spec.excluded_events if name not in spec.reports]
    events_df = exclude_event_types(
        union_by_name(map(checked_log, batches)), unused_types
    )
    partition_cols = ["event_name", "event_date"]
    events_df.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    ).parquet(path)


def read_staged_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by `stage_log`. Filters on event name and date prune partitions."""
    # Spark writes empty strings to the null partition. Event names are never null, so restore them.
    return read_log(spark, path).fillna({"event_name": ""})
