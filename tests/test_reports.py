"""Test backfilling and daily report aggregation."""

import statistics
from dataclasses import replace

import pytest

from eventfold.errors import SpecError
from eventfold.functions.params import INT_SLOT, STRING_SLOT
from eventfold.operators import report
from eventfold.operators.backfill import backfill
from eventfold.operators.flatten import flatten
from eventfold.operators.report import is_single_pass, build_report_from_log
from eventfold.operators.user_days import can_preaggregate
from eventfold.plans import Measure, Param, ReportPlan, ReportShape, TablePlan, presets
from eventfold.sources.folder import DataFolder
from tests.helpers import DAY_1, DAY_2, row_counts, event, make_log

VIEW = TablePlan(
    "view", [presets.GROUP_ID, Param("x", INT_SLOT), Param("text", STRING_SLOT)]
)


def make_report_plan(*measures):
    return ReportPlan(VIEW, ("x", "text"), measures)


def test_backfill_overwrites_with_first_non_null_value_per_event_type_user_and_day(
    spark,
):
    log = make_log(
        spark,
        event("click", at=0, group_id=9),
        event(at=1),
        event(at=2, group_id=1),
        event(at=3, group_id=2),
        event(at=4, day=DAY_2),
        event(at=5, user=None, group_id=6),
        event(at=5, user=None, group_id=5),
    )
    rows = row_counts(
        build_report_from_log(log, make_report_plan()),
        "event_date",
        "group_id",
        "view_times",
    )
    assert rows == {(DAY_1, 1, 3): 1, (DAY_1, 5, 0): 1, (DAY_2, None, 1): 1}


def test_backfill_is_idempotent(spark, folders):
    flat_df = flatten(DataFolder(spark, folders["awkward"]).log, presets.PURCHASE)
    backfilled_df = backfill(flat_df, ["country", "group_id"])
    assert (
        row_counts(backfill(backfilled_df, ["country", "group_id"]))
        == row_counts(backfilled_df)
        != row_counts(flat_df)
    )


def test_secondary_sort_columns_break_ties(spark):
    log = make_log(spark, event(group_id=1, text="b"), event(group_id=2, text="a"))
    plan = replace(make_report_plan(), shape=ReportShape(order=("ts", "text")))
    assert row_counts(build_report_from_log(log, plan), "group_id", "view_times") == {
        (2, 2): 1
    }


@pytest.mark.parametrize(
    "dropped_keys", [("itemId", "revenueCents"), ("revenueCents",)]
)
@pytest.mark.parametrize("distinct", [False, True])
def test_user_day_preaggregation_matches_general_aggregation(
    spark, folders, dropped_keys, distinct
):
    log = DataFolder(spark, folders["awkward"]).log
    base_plan = presets.PURCHASE_REPORT
    measures = (
        *base_plan.measures,
        Measure("revenue_cents", "mean", "avg", distinct, "BIGINT"),
    )
    preagg_plan = replace(base_plan, dropped_keys=dropped_keys, measures=measures)
    general_plan = replace(
        preagg_plan, measures=(*measures, Measure("item_id", "spread", "stddev"))
    )
    assert (
        can_preaggregate(preagg_plan)
        and not can_preaggregate(general_plan)
        and is_single_pass(preagg_plan) != distinct
    )
    assert row_counts(
        build_report_from_log(log, general_plan).drop("spread")
    ) == row_counts(build_report_from_log(log, preagg_plan))


def test_measures_use_backfilled_values_and_cast_before_deduplication(spark):
    log = make_log(
        spark, event(at=1, group_id=3, text="7"), event(at=2, group_id=5, text="07")
    )
    plan = make_report_plan(
        Measure("group_id", "groups"), Measure("text", distinct=True, cast_type="INT")
    )
    assert row_counts(build_report_from_log(log, plan), "groups", "text") == {(6, 7): 1}


def test_users_are_counted_once_when_a_report_row_spans_platforms(spark):
    log = make_log(spark, event(), {**event(), "platform": "WEB"})
    shape = ReportShape(non_dimensions=("user_pseudo_id", "platform"))
    plan = replace(make_report_plan(presets.BUYERS), shape=shape)
    assert row_counts(build_report_from_log(log, plan), "view_times", "buyers") == {
        (2, 1): 1
    }


@pytest.mark.parametrize(
    ("measure", "message"),
    [
        (Measure("x"), "sum of text"),
        (Measure("x", func="AVG"), "avg of text"),
        (Measure("absent"), "cannot be computed"),
        (Measure("x", func="upper"), "cannot be computed"),
        (Measure("x", func="no_such_aggregate"), "cannot be computed"),
    ],
)
def test_invalid_measure_raises_spec_error(spark, measure, message):
    with pytest.raises(SpecError, match=message):
        build_report_from_log(make_log(spark), make_report_plan(measure))


def test_invalid_measure_cast_fails_with_ansi_mode_disabled(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    plan = make_report_plan(Measure("text", cast_type="BIGINT"))
    with pytest.raises(Exception, match="bad_cast of 'n/a'"):
        build_report_from_log(make_log(spark, event(text="n/a")), plan).collect()


def test_median_is_exact_for_groups_above_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(report, "MAX_PLAIN_MEDIAN_VALUES", 1)
    values = {
        size: [(n * 7919 % size) ** 2 for n in range(size)]
        for size in (1, 2, 3, 30_000)
    }
    events = [
        event(user=str(size), group_id=size, x=x)
        for size in values
        for x in values[size]
    ]
    log = make_log(spark, *events, event(user="2"))
    medians_df = build_report_from_log(
        log, make_report_plan(Measure("x", func="median", cast_type="BIGINT"))
    )
    expected = {size: statistics.median(xs) for size, xs in values.items()}
    assert dict(medians_df.select("group_id", "x").collect()) == expected
