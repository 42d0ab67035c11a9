"""Distinct-count sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2 ** 14 registers or samples give a standard error of about 0.8%.
PRECISION = 14


def fingerprint(value: Column) -> Column:
    """Hash a non-null value for use in sketches, which skip empty strings and reject doubles."""
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(hashes: Column) -> Column:
    """Aggregate hashed values into a HyperLogLog sketch of at most 16 KB."""
    return hll_sketch_agg(hashes, PRECISION)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate from an unmerged sketch depends on input order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
