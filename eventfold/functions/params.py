"""Helpers for reading `event_params`, the array of (key, value) entries on every event.

Each value has one field per data type, called a slot. Keys can be null or duplicated, so the array
is searched directly: converting it to a map would fail on such keys even if they are never read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_overlap,
    arrays_zip,
    col,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from eventfold.functions.names import leaf_name

# Field names and data types of the value struct.
STRING_SLOT, INT_SLOT, DOUBLE_SLOT = SLOTS = (
    "string_value",
    "int_value",
    "double_value",
)
SLOT_TYPES = {STRING_SLOT: "STRING", INT_SLOT: "BIGINT", DOUBLE_SLOT: "DOUBLE"}

KEYS = "event_params.key"


def param(key: str | Column, slot: str, keys: str | Column = KEYS) -> Column:
    """Return `slot` from the first exact match for `key`, or null. Only that slot is scanned."""
    index = (array_position(keys, key) - 1).cast("int")
    return get(col("event_params.value").getField(slot), index)


def amount(event_name: str, key: str) -> Column:
    """Return an integer parameter for rows of the given event type, and null otherwise."""
    return when(col("event_name") == event_name, param(key, INT_SLOT))


def has_duplicate_key(keys_to_check: Column | None = None) -> Column:
    """Check whether the event repeats any key in the array `keys_to_check` (default: all keys).

    Duplicates are rare, so a cheap size check guards the exact check, which looks for equal
    adjacent keys after sorting. Neither uses a lambda, which would disable whole-stage codegen.
    """

    def zip_pairs(left: Column, right: Column) -> Column:
        return arrays_zip(left.alias("left"), right.alias("right"))

    keys_to_check = keys_except([]) if keys_to_check is None else keys_to_check
    n_entries = array_size(KEYS)
    sorted_keys = sort_array(KEYS)
    adjacent_pairs = zip_pairs(sorted_keys, F.slice(sorted_keys, 2, n_entries))
    has_any_duplicate = array_size(array_distinct(KEYS)) < n_entries
    has_checked_duplicate = arrays_overlap(
        adjacent_pairs, zip_pairs(keys_to_check, keys_to_check)
    )
    return when(has_any_duplicate, has_checked_duplicate).eqNullSafe(True)


def keys_except(excluded_keys: Sequence[str]) -> Column:
    """Return the event's distinct non-null keys that are not in `excluded_keys`."""
    return array_except(KEYS, lit([None, *excluded_keys]).cast("array<string>"))


def has_value(value: Column) -> Column:
    """Check whether any slot of a value struct is non-null."""
    has_string, has_int, has_double = (value[slot].isNotNull() for slot in SLOTS)
    return has_string | has_int | has_double


def explode_params(
    log: DataFrame, *keep_cols: str, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Explode entries with a non-null key into rows of `keep_cols`, `param_key` and `slots`."""
    col_names = [leaf_name(path) for path in keep_cols]
    if set(slots) == set(SLOTS):
        exploded = log.select(*keep_cols, "event_params").select(
            "*", inline("event_params")
        )
        value_cols = [f"value.{slot}" for slot in slots]
    else:
        # Spark does not prune nested fields of an exploded array, so explode only the keys.
        arrays = log.select(
            *keep_cols, KEYS, *[f"event_params.value.{slot}" for slot in slots]
        )
        exploded = arrays.select(
            *col_names, *slots, posexplode("key").alias("_place", "key")
        )
        value_cols = [get(slot, "_place").alias(slot) for slot in slots]
    valid_entries = exploded.filter(isnotnull("key"))
    return valid_entries.select(*col_names, col("key").alias("param_key"), *value_cols)


def explode_first_params(log: DataFrame, key_filter: Column) -> DataFrame:
    """Return one row per event and `param_key` matching `key_filter`, with its first `value`."""
    is_first = array_position("_keys", col("param_key")) == col("_place") + 1
    return (
        log.withColumns({"_keys": col(KEYS), "_values": col("event_params.value")})
        .select("*", posexplode("_keys").alias("_place", "param_key"))
        .filter(key_filter & is_first)
        .withColumn("value", get("_values", "_place"))
        .drop("_keys", "_values", "_place", "event_params")
    )


def by_slot(measures: Callable[[str], list[Column]]) -> Column:
    """Build an array with one struct per slot: `value_type` plus the `measures(slot)` columns."""
    return array(
        *[struct(lit(slot).alias("value_type"), *measures(slot)) for slot in SLOTS]
    )
