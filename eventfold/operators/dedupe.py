"""Deduplicate events by their identity key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from eventfold.functions.names import column
from eventfold.plans.spec import IDENTITY
from eventfold.storage import materialize

MAYBE_DUPLICATE = "_may_repeat"

# Size of the duplicate-key Bloom filter in 64-bit words. Bounds the broadcast for any input.
N_FILTER_WORDS = 2**20
BITS_PER_IDENTITY = 4


def has_identity(key_cols: Sequence[str] = IDENTITY) -> Column:
    """Return whether all key columns are non-null. Only such rows can be deduplicated."""
    return reduce(operator.and_, [column(name).isNotNull() for name in key_cols])


def flag_possible_duplicates(
    df: DataFrame, key_cols: Sequence[str] = IDENTITY
) -> DataFrame:
    """Add the `MAYBE_DUPLICATE` flag column, shuffling only the key hashes.

    Hashes that occur more than once go into a Bloom filter. It flags every duplicate, along with
    false positives that increase as it fills up, so flagged rows still need an exact comparison.
    """

    def word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 32), lit(N_FILTER_WORDS))

    def bit_mask(hash_col: Column) -> Column:
        positions = [
            shiftright(hash_col, 6 * i).bitwiseAND(63) for i in range(BITS_PER_IDENTITY)
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
            for p in positions
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    key_hash = xxhash64(*map(column, key_cols))
    duplicate_hash = col("_hash")
    bloom_filter = (
        df.filter(has_identity(key_cols))
        .groupBy(key_hash.alias("_hash"))
        .count()
        .filter(col("count") > 1)
        .groupBy(word_index(duplicate_hash).alias("_word"))
        .agg(bit_or(bit_mask(duplicate_hash)).alias("_bits"))
    )
    is_in_filter = (
        col("_bits").bitwiseAND(bit_mask(key_hash)).eqNullSafe(bit_mask(key_hash))
    )
    joined = df.join(
        broadcast(materialize(bloom_filter)),
        word_index(key_hash) == col("_word"),
        "left",
    )
    return joined.withColumn(MAYBE_DUPLICATE, is_in_filter).drop("_word", "_bits")


def deduplicate(
    df: DataFrame,
    order: Sequence[str],
    key_cols: Sequence[str] = IDENTITY,
    may_repeat: Column | bool = True,
) -> DataFrame:
    """Keep the first row per key by `order` and add `n_copies`.

    Partial aggregation combines duplicates before the shuffle, so a heavily duplicated event causes
    no skew. The remaining columns break ties, making the result deterministic across task retries.
    Rows with a null key column are all kept. Rows where `may_repeat` is false are known to be
    unique and skip the shuffle.
    """
    is_candidate = has_identity(key_cols) & lit(may_repeat)
    other_cols = [name for name in df.columns if name not in (*key_cols, *order)]
    first_row = F.min(struct(*map(column, [*order, *other_cols])))
    deduplicated_df = (
        df.filter(is_candidate)
        .groupBy(*map(column, key_cols))
        .agg(first_row.alias("_first"), count("*").alias("n_copies"))
        .select(*map(column, key_cols), "_first.*", "n_copies")
    )
    passthrough_df = df.filter(~is_candidate).withColumn(
        "n_copies", lit(1).cast("long")
    )
    return passthrough_df.unionByName(deduplicated_df)
