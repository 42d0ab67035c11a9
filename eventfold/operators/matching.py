"""Anti-joins that find incoming rows not yet present in a target table."""

import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from eventfold.functions.names import column
from eventfold.functions.times import HOUR
from eventfold.operators.dedupe import has_identity
from eventfold.operators.joins import join_on, salted_join
from eventfold.plans import Match
from eventfold.plans.spec import EQUALITIES
from eventfold.storage import materialize

_COMPARE = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "!=": operator.ne,
    "<>": operator.ne,
}

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Hour buckets wrap around after about seven years, which caps the broadcast size for any input.
MAX_BROADCAST_HOURS = 2**16

Terms = Sequence[tuple[str, str]]


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, match: Match = Match()
) -> DataFrame:
    """Return incoming rows that match no existing row, without deduplicating the batch itself.

    An OR match runs as one equi-join per column to avoid a nested loop join.
    """
    term_groups = (
        [[term] for term in match.terms] if match.connective == "or" else [match.terms]
    )
    unmatched_df = incoming_df
    for terms in term_groups:
        match_cols = list(dict.fromkeys(name for name, _ in terms))
        candidates_df = existing_df.select(*map(column, match_cols))
        for name in {name for name, comparator in terms if comparator != "<=>"}:
            candidates_df = candidates_df.filter(column(name).isNotNull())
        if all(comparator in EQUALITIES for _, comparator in terms):
            if "event_timestamp" in match_cols:
                candidates_df = prune_to_delivery_hours(candidates_df, incoming_df)
            unmatched_df = salted_join(
                unmatched_df, candidates_df.distinct(), match_cols, "left_anti"
            )
        else:
            unmatched_df = _anti_join_on_bounds(unmatched_df, candidates_df, terms)
    return unmatched_df


def exclude_self_matches(df: DataFrame, match: Match) -> DataFrame:
    """Filter already stored rows down to those that a merge could insert again.

    The excluded rows are guaranteed to match their stored copy, so they need no lookup.
    """
    if any(
        comparator not in (*EQUALITIES, "<=", ">=") for _, comparator in match.terms
    ):
        return df
    return df.filter(~has_identity(match.columns))


def prune_to_delivery_hours(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Prune existing rows to the `event_timestamp` hour buckets present in the incoming batch.

    The result is a superset of the exact timestamp matches. A table holds a long history while a
    batch spans a few days, so this avoids most of the shuffle.
    """
    hour = pmod(floor(col("event_timestamp") / HOUR), lit(MAX_BROADCAST_HOURS))
    hours_df = broadcast(incoming_df.select(hour.alias("_hour")).distinct())
    return join_on(
        existing_df.withColumn("_hour", hour), hours_df, ["_hour"], "left_semi"
    ).drop("_hour")


def _anti_join_on_bounds(
    incoming_df: DataFrame, existing_df: DataFrame, terms: Terms
) -> DataFrame:
    """Anti-join on inequality conditions using min/max bounds instead of every existing row.

    Among rows that agree on all other columns, only the min and max of the last inequality column
    affect the result, so the column with the highest cardinality should come last.
    """
    join_keys = list(
        dict.fromkeys(name for name, comparator in terms if comparator in EQUALITIES)
    )
    *range_terms, (last_col, last_comparator) = [
        term for term in terms if term[1] not in EQUALITIES
    ]
    range_cols = [
        column(name).alias(f"_mark_{i}") for i, (name, _) in enumerate(range_terms)
    ]
    bounds_df = materialize(
        existing_df.groupBy(*map(column, join_keys), *range_cols).agg(
            F.min(column(last_col)).alias("_low"),
            F.max(column(last_col)).alias("_high"),
        )
    )
    conditions = [
        _COMPARE[comparator](col(f"_mark_{i}"), column(name))
        for i, (name, comparator) in enumerate(range_terms)
    ]
    compare = _COMPARE[last_comparator]
    conditions.append(
        compare(col("_low"), column(last_col)) | compare(col("_high"), column(last_col))
    )
    if join_keys:
        return join_on(incoming_df, bounds_df, join_keys, "left_anti", conditions)
    return _broadcast_anti_join(incoming_df, bounds_df, conditions)


def _broadcast_anti_join(
    incoming_df: DataFrame, bounds_df: DataFrame, conditions: list[Column]
) -> DataFrame:
    """Anti-join without an equi-join key by broadcasting the bounds in size-based chunks."""
    size_bytes = (
        bounds_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    n_chunks = math.ceil(size_bytes / MAX_BROADCAST_BYTES)
    for chunk_id in range(n_chunks):
        in_chunk = pmod(xxhash64(*bounds_df.columns), lit(n_chunks)) == chunk_id
        incoming_df = incoming_df.join(
            broadcast(bounds_df.filter(in_chunk)), conditions, "left_anti"
        )
    return incoming_df
