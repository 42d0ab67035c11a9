"""Null-safe and salted joins between rows and their per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from eventfold.functions.names import column
from eventfold.operators.salts import SALT, Salts


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns.

    Null-safe keys also force a dedicated shuffle on both sides, even if the right side was just
    grouped by them. Adaptive query execution needs that plan shape to split a skewed key across
    tasks.
    """
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*conditions, *also], how
    )
    return joined.drop(*right_aliases.values())


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str,
    salts: Salts | None = None,
) -> DataFrame:
    """Join `df` to one summary row per key using `join_on`, salting skewed keys across tasks.

    Counts the rows per key first, unless precomputed `salts` for these keys are provided.
    """
    salts = salts or Salts(df, keys)
    if not salts.are_needed:
        return join_on(df, summary, keys, how)
    return join_on(salts.spread(df), salts.repeat(summary), [*keys, SALT], how).drop(
        SALT
    )
