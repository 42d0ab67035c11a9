"""Profile event parameter values and their coverage across app versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    char_length,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    row_number,
    sort_array,
    struct,
    when,
)

from eventfold.functions.params import (
    DOUBLE_SLOT,
    INT_SLOT,
    SLOTS,
    STRING_SLOT,
    explode_params,
    has_value,
    param,
)
from eventfold.operators.events import with_app_id
from eventfold.operators.joins import join_on
from eventfold.plans import Spec
from eventfold.storage import materialize

PARAM = ("event_name", "param_key")


def type_profile(log: DataFrame) -> DataFrame:
    """Profile each parameter's slot usage and infer the narrowest type that fits all its values."""

    def all_strings_match(pattern: str) -> Column:
        return count_if(~col(STRING_SLOT).rlike(rf"\A(?:{pattern})\z")) == 0

    n_string, n_int, n_double = (
        count(slot) for slot in (STRING_SLOT, INT_SLOT, DOUBLE_SLOT)
    )
    suggested_type = (
        when(n_string + n_int + n_double == 0, None)
        .when((n_double == 0) & all_strings_match("-?[0-9]{1,18}"), "BIGINT")
        .when(all_strings_match(r"-?[0-9]+(\.[0-9]+)?"), "DOUBLE")
        .when((n_int + n_double == 0) & all_strings_match("(?i)true|false"), "BOOLEAN")
        .otherwise("STRING")
    )
    return (
        explode_params(log, "event_name")
        .groupBy(*PARAM)
        .agg(
            count("*").alias("n_entries"),
            n_string.alias("n_string"),
            n_int.alias("n_int"),
            n_double.alias("n_double"),
            count_if(~has_value(struct(*SLOTS))).alias("n_empty"),
            F.max(char_length(STRING_SLOT)).alias("max_length"),
            suggested_type.alias("suggested_type"),
        )
    )


def coverage_by_version(log: DataFrame, spec: Spec) -> DataFrame:
    """Compute the share of events that populate each allowed key, per app version and event type."""
    allowed_keys = list(spec.allowed_keys)
    sent_params = F.filter(
        "event_params",
        lambda entry: entry.key.isin(allowed_keys) & has_value(entry.value),
    )
    group_cols = ["id", "version", "event_name"]
    # Pre-aggregate by key set, which yields far fewer rows than exploding every event's entries.
    key_set_counts = materialize(
        log.withColumn("keys", array_distinct(sort_array(sent_params.key)))
        .select("app_info.*", "event_name", "keys")
        .groupBy(*group_cols, "keys")
        .agg(count("*").alias("n"))
    )
    event_counts = key_set_counts.groupBy(*group_cols).agg(F.sum("n").alias("n_events"))
    sent_counts = (
        key_set_counts.withColumn("param_key", explode("keys"))
        .groupBy(*group_cols, "param_key")
        .agg(F.sum("n").alias("n_sent"))
    )
    expected_params = join_on(
        event_counts, sent_counts.select(*PARAM).distinct(), ["event_name"]
    )
    return (
        join_on(expected_params, sent_counts, [*group_cols, "param_key"], "left")
        .fillna({"n_sent": 0})
        .select(*group_cols, "param_key", "n_events", "n_sent")
        .withColumn("coverage", col("n_sent") / col("n_events"))
    )


def top_values(log: DataFrame, n: int = 10) -> DataFrame:
    """Return each parameter's `n` most frequent string or integer values and their shares.

    Spark applies the top-`n` limit per task before ranking, so high-cardinality keys stay cheap.
    """
    param_value = coalesce(STRING_SLOT, col(INT_SLOT).cast("string")).alias(
        "param_value"
    )
    counts = (
        explode_params(log, "event_name", slots=(STRING_SLOT, INT_SLOT))
        .select(*PARAM, param_value)
        .filter(isnotnull("param_value"))
        .groupBy(*PARAM, "param_value")
        .agg(count("*").alias("n_entries"))
    )
    rank_window = Window.partitionBy(*PARAM).orderBy(desc("n_entries"), "param_value")
    ranked = counts.withColumn("value_rank", row_number().over(rank_window))
    totals = counts.groupBy(*PARAM).agg(F.sum("n_entries").alias("n_all"))
    share = (col("n_entries") / col("n_all")).alias("share")
    top_n = join_on(ranked.filter(col("value_rank") <= n), totals, PARAM)
    return top_n.select(*PARAM, "value_rank", "param_value", "n_entries", share)


def summarize_renamed_param(
    events: DataFrame,
    old_key: str,
    new_key: str,
    slot: str,
    output_col: str,
    **measures: Column,
) -> DataFrame:
    """Count old and new key usage and sum `measures` per day, app and parameter value.

    The new key takes precedence when an event has both.
    """
    columns = {"_old": param(old_key, slot), "_new": param(new_key, slot), **measures}
    old_value = col("_old")
    new_value = col("_new")
    return (
        with_app_id(events)
        .withColumns(columns)
        .groupBy("event_date", "id", coalesce(new_value, old_value).alias(output_col))
        .agg(
            count("*").alias("n_rows"),
            count_if(old_value.isNotNull() & new_value.isNull()).alias("n_old_only"),
            count_if(old_value.isNull() & new_value.isNotNull()).alias("n_new_only"),
            count_if(old_value != new_value).alias("n_conflicts"),
            *[F.sum(measure).alias(measure) for measure in measures],
        )
    )
