"""Test new-row detection against a brute-force pairwise comparison."""

import operator
import random
from collections import Counter

import pytest

from eventfold.functions.frames import literal_rows
from eventfold.functions.times import HOUR
from eventfold.operators import matching
from eventfold.operators.matching import find_new_rows, exclude_self_matches
from eventfold.plans import Match
from tests.helpers import row_counts

SCHEMA = "a INT, b INT, c INT"
COMPARE = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "!=": operator.ne,
}


def random_rows(seed, n_rows):
    rng = random.Random(seed)
    return [tuple(rng.choice([None, 0, 1, 2, 3]) for _ in "abc") for _ in range(n_rows)]


def expected_unmatched_rows(incoming, existing, match):
    def evaluate_term(term, existing_row, incoming_row):
        column, comparator = term
        left = existing_row["abc".index(column)]
        right = incoming_row["abc".index(column)]
        if comparator == "<=>":
            return left == right
        return None not in (left, right) and COMPARE[comparator](left, right)

    combine = all if match.connective == "and" else any
    return Counter(
        new
        for new in incoming
        if not any(
            combine(evaluate_term(term, old, new) for term in match.terms)
            for old in existing
        )
    )


@pytest.mark.parametrize("connective", ["and", "or"])
@pytest.mark.parametrize(
    "comparator", ["=", "<=>", ">=", "<", "!=", ("=", ">", "<="), ("!=", "<=>", ">=")]
)
def test_find_new_rows_matches_reference_for_each_join_condition(
    spark, comparator, connective
):
    match = Match(("a", "b", "c"), comparator, connective)
    incoming = random_rows(1, 200)
    existing = random_rows(2, 12 if connective == "and" else 2)
    new_df = find_new_rows(
        *(literal_rows(spark, rows, SCHEMA) for rows in (incoming, existing)), match
    )
    assert row_counts(new_df) == expected_unmatched_rows(incoming, existing, match)


def test_find_new_rows_uses_chunks_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_BYTES", 100)
    match = Match(("a", "b", "c"), ">")
    incoming = random_rows(3, 200)
    existing = random_rows(4, 20)
    new_df = find_new_rows(
        *(literal_rows(spark, rows, SCHEMA) for rows in (incoming, existing)), match
    )
    assert row_counts(new_df) == expected_unmatched_rows(incoming, existing, match)


@pytest.mark.parametrize("comparator", ["=", ">="])
def test_all_rows_are_new_when_existing_table_is_empty(spark, comparator):
    incoming_df = literal_rows(spark, random_rows(5, 10), SCHEMA)
    assert row_counts(
        find_new_rows(incoming_df, incoming_df.limit(0), Match(["a"], comparator))
    ) == row_counts(incoming_df)


@pytest.mark.parametrize(("comparator", "nulls"), [("=", [(None,)]), ("<=>", [])])
def test_pruning_to_batch_hours_preserves_all_matches(spark, comparator, nulls):
    timestamps = [
        None,
        -(2**63),
        -1,
        0,
        HOUR - 1,
        HOUR * matching.MAX_BROADCAST_HOURS,
        2**63 - 1,
    ]
    existing_df = literal_rows(
        spark, [(ts,) for ts in timestamps], "event_timestamp BIGINT"
    )
    incoming_df = existing_df.union(literal_rows(spark, [(HOUR,)], existing_df.schema))
    new_df = find_new_rows(
        incoming_df, existing_df, Match(["event_timestamp"], comparator)
    )
    assert row_counts(new_df) == Counter([(HOUR,), *nulls])


@pytest.mark.parametrize("comparator", ["=", "<=>", ">=", ("=", "=", ">")])
def test_excluding_self_matches_does_not_change_result(spark, comparator):
    match = Match(("a", "b", "c"), comparator)
    rows = random_rows(6, 60)
    existing_df = literal_rows(spark, rows, SCHEMA)
    new_df = find_new_rows(exclude_self_matches(existing_df, match), existing_df, match)
    assert row_counts(new_df) == expected_unmatched_rows(rows, rows, match)
