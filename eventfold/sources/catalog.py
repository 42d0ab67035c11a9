"""The parameter catalog, which lists each event type's parameter keys and their value slots.

The catalog DataFrame has the columns `line_no`, `event_name`, `param_key` and `value_type`. Order
matters: when a key is listed with multiple slots, the row with the highest `line_no` is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from eventfold.errors import SpecError
from eventfold.functions.names import column
from eventfold.functions.params import SLOTS, by_slot, explode_params
from eventfold.plans import Spec
from eventfold.plans.tables import is_valid_catalog_line

CATALOG_COLUMNS = ("event_name", "param_key", "value_type")

# Spreadsheet-compatible CSV options that preserve keys exactly, including whitespace.
_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_catalog(spark: SparkSession, path: str, empty_keys: bool = False) -> DataFrame:
    """Read a catalog from a CSV file with a header, or a directory containing one such file.

    `event_name` is resolved by name. The first two remaining columns are used as the key and slot,
    regardless of their names. Empty fields become null, and incomplete rows are kept. With
    `empty_keys`, a key written as `""` is read as an empty string instead.
    """
    # Spark distinguishes `""` from a missing field only when `nullValue` is non-empty.
    raw_df = spark.read.csv(path, multiLine=True, nullValue="\0", **_CSV)
    if len(raw_df.inputFiles()) != 1:
        raise SpecError(
            f"the catalog {path} must be one file, since its line order matters"
        )
    other_cols = [name for name in raw_df.columns if name != "event_name"]
    if "event_name" not in raw_df.columns or len(other_cols) < 2:
        raise SpecError(
            f"the catalog {path} needs event_name, key and slot: {raw_df.columns}"
        )
    fields = dict(
        zip(CATALOG_COLUMNS, map(column, ("event_name", *other_cols[:2])), strict=True)
    )
    for name in set(CATALOG_COLUMNS) - ({"param_key"} if empty_keys else set()):
        fields[name] = nullif(fields[name], lit(""))
    # A file read with `multiLine` is never split, so the IDs are consecutive and in file order.
    return raw_df.select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        *[value.alias(name) for name, value in fields.items()],
    )


def write_catalog(
    catalog: DataFrame, path: str, order: Sequence[str] = CATALOG_COLUMNS
) -> None:
    """Write the catalog, sorted by `order`, as a single-file CSV directory for `read_catalog`."""
    write_sorted_csv(catalog, path, CATALOG_COLUMNS, order)


def write_sorted_csv(
    df: DataFrame, path: str, columns: Sequence[str] = ("*",), order: Sequence[str] = ()
) -> None:
    """Write a single sorted CSV file. Intended for manually edited key lists, not event data."""
    sorted_df = df.repartition(1).sortWithinPartitions(*order or df.columns)
    sorted_df.select(*columns).write.csv(path, **_CSV)


def discover_catalog(log: DataFrame) -> DataFrame:
    """Infer the catalog from the event log, adding `n_entries`, `first_date` and `last_date`.

    `line_no` only ranks the slots within a key, alphabetically, so strings take precedence over
    integers and integers over doubles.
    """

    def build_usage_aggs(slot: str) -> list[Column]:
        usage_date = when(isnotnull(slot), col("event_date"))
        return [
            count(slot).alias("n_entries"),
            F.min(usage_date).alias("first_date"),
            F.max(usage_date).alias("last_date"),
        ]

    return (
        explode_params(log, "event_name", "event_date")
        .groupBy("event_name", "param_key")
        .agg(by_slot(build_usage_aggs).alias("slots"))
        .select("event_name", "param_key", inline("slots"))
        .filter(col("n_entries") > 0)
        .withColumn("line_no", array_position(lit(sorted(SLOTS)), col("value_type")))
    )


def with_new_lines(catalog: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Append the batch's new (event type, key, slot) combinations to the catalog."""
    return _append_missing_lines(catalog, discover_catalog(batch_df), CATALOG_COLUMNS)


def with_new_keys(catalog: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Append the batch's new keys to the catalog, each with its most frequent slot.

    Unlike `with_new_lines`, this never changes the slot of an existing column.
    """
    most_frequent_slot = max_by("value_type", struct("n_entries", "line_no")).alias(
        "value_type"
    )
    discovered_df = (
        discover_catalog(batch_df)
        .groupBy("event_name", "param_key")
        .agg(most_frequent_slot)
    )
    return _append_missing_lines(
        catalog,
        discovered_df.withColumn("line_no", lit(1)),
        ("event_name", "param_key"),
    )


def _append_missing_lines(
    catalog: DataFrame, discovered_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    existing_df = catalog.select(*CATALOG_COLUMNS, "line_no")
    max_line_no = coalesce(existing_df.agg(F.max("line_no")).scalar(), lit(0))
    new_df = discovered_df.join(
        existing_df.filter(is_valid_catalog_line()), list(join_keys), "left_anti"
    )
    return existing_df.unionByName(
        new_df.select(*CATALOG_COLUMNS, (max_line_no + col("line_no")).alias("line_no"))
    )


def find_unknown_keys(catalog: DataFrame, spec: Spec) -> DataFrame:
    """Return the distinct catalog keys that are neither allowed nor ignored, even on invalid rows."""
    keys_df = catalog.select("param_key").dropna()
    return keys_df.filter(~col("param_key").isin(spec.known_keys)).distinct()
