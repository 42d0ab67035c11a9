"""Approximate quantiles and distinct counts for event parameters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    percentile_approx,
    when,
)

from eventfold.estimates.sketches import distinct_estimate, distinct_sketch, fingerprint
from eventfold.functions.params import DOUBLE_SLOT, INT_SLOT, by_slot, explode_params

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def quantiles(log: DataFrame) -> DataFrame:
    """Return exact count, min, max and approximate quantiles of each parameter's finite values."""
    finite_double = when(F.abs(DOUBLE_SLOT) < float("inf"), col(DOUBLE_SLOT))
    percentiles = percentile_approx("number", list(QUANTILES.values()), RANK_ACCURACY)
    return (
        explode_params(log, "event_name", slots=(INT_SLOT, DOUBLE_SLOT))
        .withColumn("number", coalesce(col(INT_SLOT).cast("double"), finite_double))
        .filter(isnotnull("number"))
        .groupBy("event_name", "param_key")
        .agg(
            count("*").alias("n_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def cardinalities(log: DataFrame) -> DataFrame:
    """Return the exact value count and approximate distinct count per parameter and slot."""
    slot_counts = by_slot(
        lambda slot: [
            count(slot).alias("n_values"),
            distinct_estimate(distinct_sketch(fingerprint(col(slot)))).alias(
                "approx_distinct"
            ),
        ]
    )
    return (
        explode_params(log, "event_name")
        .groupBy("event_name", "param_key")
        .agg(slot_counts.alias("slots"))
        .select("event_name", "param_key", inline("slots"))
        .filter(col("n_values") > 0)
    )
