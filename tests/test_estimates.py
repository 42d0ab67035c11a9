"""Check that estimates are within tolerance of exact results, even with saturated sketches."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, struct

from eventfold.estimates import queries, users
from eventfold.estimates.params import QUANTILES
from eventfold.twins import get_reference_sql
from tests.helpers import DAY_1, run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def compared(request, spark, folders):
    """Provide a function returning estimated and exact rows keyed by the first `n_keys` columns."""

    def run_queries(query, n_keys):
        folder = folders[request.param]
        tables = query(spark, folder).toArrow(), run_sql(
            folder, get_reference_sql(query, "_exact")
        )
        rows = [[tuple(row.values()) for row in table.to_pylist()] for table in tables]
        return [{row[:n_keys]: row[n_keys:] for row in table} for table in rows]

    return run_queries


def test_overlaps(compared):
    estimated, exact = compared(queries.approx_audience_overlap, 3)
    assert estimated.keys() == exact.keys()
    for key, (n_union, n_intersection) in estimated.items():
        assert 0 <= n_intersection <= n_union
        assert (n_union, n_intersection) == pytest.approx(
            exact[key], abs=0.04 * exact[key][0]
        )


def test_heavy_users(compared):
    estimated, exact = compared(queries.approx_heavy_users, 3)
    shares = {key: n_events / key[2] for key, (n_events,) in exact.items()}
    assert {key for key, share in shares.items() if share >= 0.01} <= estimated.keys()
    for key, (n_events,) in estimated.items():
        assert shares[key] >= 0.005
        assert n_events / key[2] == pytest.approx(shares[key], abs=0.0025)


def test_quantiles(compared):
    estimated, exact = compared(queries.approx_param_quantiles, 2)
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        assert estimated[key][:3] == (len(values), values[0], values[-1])
        for quantile, value in zip(QUANTILES.values(), estimated[key][3:], strict=True):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.001
                <= quantile
                <= upper_rank / len(values) + 0.001
            )


def test_saturated_sketches_are_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    def make_user_events(event_name, start, end):
        return spark.range(start, end).select(
            lit(event_name).alias("event_name"),
            lit(DAY_1).alias("event_date"),
            lit("IOS").alias("platform"),
            struct(lit("app").alias("id")).alias("app_info"),
            col("id").cast("string").alias("user_pseudo_id"),
        )

    log_df = make_user_events("a", 0, 200_000).union(
        make_user_events("b", 150_000, 300_000)
    )
    baseline, with_duplicates = (
        dict(users.daily_users(df).select("event_name", "approx_users").collect())
        for df in (log_df.coalesce(1), log_df.union(log_df).repartition(5))
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx({"a": 200_000, "b": 150_000}, rel=0.03)
    )
    assert users.audience_overlap(log_df).first()[3:] == pytest.approx(
        (300_000, 50_000), abs=9_000
    )
