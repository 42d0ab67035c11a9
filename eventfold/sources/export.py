"""Parse JSON Lines exports into the event log schema.

Spark's JSON reader silently coerces any value to a string and ignores trailing content after an
object. To detect both, leaf fields are first parsed as variants, which preserve their JSON types,
and each line is wrapped in a JSON envelope.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    forall,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from eventfold.sources.log import LOG_SCHEMA, REQUIRED_FIELDS
from eventfold.storage import Table, materialize, temporary_folder

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_CLOCK = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_OFFSET = r"Z|[+-](?:0\d|1[0-4])(?::?[0-5]\d)?"
_ISO_TIME = rf"\A({_DATE}T{_CLOCK})({_OFFSET})?\z"

# The variant types accepted for each Spark type in the log schema.
_JSON_TYPES = {
    "string": ("STRING",),
    "bigint": ("BIGINT",),
    "double": ("DOUBLE", "DECIMAL", "BIGINT"),
    "date": ("STRING",),
    "timestamp_ntz": ("STRING",),
}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as one row per line, with `file_name` and `line_text` columns."""
    lines_df = spark.read.text(path)
    return lines_df.select("_metadata.file_name", col("value").alias("line_text"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line_text`, adding an `event` struct if valid or a rejection `reason` if not."""
    # Trailing content after the object either makes the envelope malformed or shifts the sentinel.
    sentinel = xxhash64("line_text")
    envelope_json = concat(
        lit('{"items":['), "line_text", lit(',{"_end":'), sentinel, lit("}]}")
    )
    items_type = ArrayType(_with_variant_leaves(LOG_SCHEMA).add("_end", "string"))
    envelope_schema = StructType().add("items", items_type).add("corrupt", "string")
    record = get("_frame.items", 0)
    trailer = get("_frame.items", 1)
    is_single_object = record.isNotNull() & trailer["_end"].eqNullSafe(
        sentinel.cast("string")
    )

    reason = when(isnull("line_text") | ~col("line_text").rlike(r"\S"), "blank line")
    reason = reason.when(~is_single_object, "not one JSON object")
    reason = reason.when(isnotnull("_frame.corrupt"), "invalid object or list")
    for name in REQUIRED_FIELDS:
        is_missing = record[name].isNull() | is_variant_null(record[name])
        reason = reason.when(is_missing, f"missing {name}")
        reason = reason.when(col("event")[name].isNull(), f"invalid {name}")
    for field in LOG_SCHEMA:
        reason = reason.when(
            ~_matches_type(record[field.name], field.dataType), f"invalid {field.name}"
        )

    event_fields = [
        _cast_variant(record[f.name], f.dataType).alias(f.name) for f in LOG_SCHEMA
    ]
    return (
        lines_df.withColumn(
            "_frame", from_json(envelope_json, envelope_schema, _STRICT_JSON)
        )
        .withColumn("event", struct(*event_fields))
        .withColumn("reason", reason)
        .select(
            *lines_df.columns,
            when(isnull("reason"), col("event")).alias("event"),
            "reason",
        )
    )


def ingest_lines(
    lines_df: DataFrame,
    log_table: Table,
    quarantine_path: str,
    *output_cols: str | Column,
) -> DataFrame:
    """Write valid lines to a nested log table and quarantine the rest with their rejection reason.

    Returns each line's `reason` plus `output_cols`, which can reference input columns and event
    fields. The intermediate parsed data is deleted afterwards.
    """
    log_table.require_absent()
    # Parsing costs far more than shuffling, and compressed exports yield few input splits.
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    if lines_df.rdd.getNumPartitions() < parallelism:
        lines_df = lines_df.repartition(parallelism)
    with temporary_folder(lines_df.sparkSession, "parsed") as temp_dir:
        parsed_df = materialize(parse_lines(lines_df), temp_dir)
        rejected_df = parsed_df.filter(isnotnull("reason")).drop("event")
        rejected_df.hint("rebalance").write.parquet(quarantine_path)
        log_table.create(parsed_df.filter(isnull("reason")).select("event.*"))
        return materialize(
            parsed_df.select("*", "event.*").select("reason", *output_cols)
        )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _cast_variant(value: Column, data_type: DataType) -> Column:
    text = value.try_cast("string")
    if data_type.simpleString() == "date":
        return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))
    if data_type.simpleString() == "timestamp_ntz":
        local_time, offset = (
            regexp_extract(text, _ISO_TIME, group) for group in (1, 2)
        )
        source_tz = when(offset != "", offset).otherwise("Z")
        return convert_timezone(
            source_tz, lit("Z"), local_time.try_cast("timestamp_ntz")
        )
    return value.try_cast(data_type)


def _matches_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            operator.and_, [_matches_type(value[f.name], f.dataType) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value, lambda item: _matches_type(item, data_type.elementType)
        )
    variant_type = substring_index(schema_of_variant(value), "(", 1)
    return value.isNull() | variant_type.isin(
        "VOID", *_JSON_TYPES[data_type.simpleString()]
    )
