"""Tests for flattening event parameters into columns."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, transform

from eventfold.errors import SpecError
from eventfold.functions.params import DOUBLE_SLOT, INT_SLOT, STRING_SLOT
from eventfold.operators.flatten import (
    flat_schema,
    flatten,
    flatten_together,
    with_status,
)
from eventfold.plans import Param, TablePlan, TableShape, presets
from eventfold.sources.folder import DataFolder
from eventfold.sources.log import open_log
from tests.helpers import row_counts, entry, event, make_log

A = TablePlan("view", [Param("a", INT_SLOT)])
BIGINT_PLAN = TablePlan("view", [Param("n", STRING_SLOT, "BIGINT")])


def test_reads_key_from_declared_slot_and_preserves_all_rows(spark):
    cases = [
        ([entry("a", 7)], "7"),
        (None, None),
        ([], None),
        ([entry("a", "7")], None),
        ([entry("A", 7), entry("a ", 7)], None),
        ([{"key": "a", "value": None}], None),
        ([None, entry(None, 1), entry("b", 1), entry("b", 2), entry("a", -8)], "-8"),
    ]
    views = [event(at=n, entries=entries) for n, (entries, _) in enumerate(cases)]
    flat_df = flatten(make_log(spark, event("other", a=1), *views), A)
    assert row_counts(flat_df, "event_timestamp", "a") == Counter(
        enumerate(value for _, value in cases)
    )


def test_duplicate_key_raises_even_if_column_is_pruned(spark):
    log_df = make_log(spark, event(entries=[entry("a"), entry("b", 1), entry("a", 8)]))
    with pytest.raises(Exception, match="repeated_key in view of 2025-03-01"):
        flatten(log_df, A).select("event_date").collect()
    lenient = TablePlan("view", A.params, TableShape(on_repeat="first"))
    with flatten_together(log_df, [lenient, presets.PURCHASE]) as flat_dfs:
        assert (
            row_counts(flatten(log_df, lenient), "a")
            == row_counts(flat_dfs["view"], "a")
            == {(None,): 1}
        )


def test_ignores_invalid_params_in_other_event_types(spark):
    log_df = make_log(
        spark, event(n="1"), event("other", entries=[entry("n", "x")] * 2)
    )
    assert row_counts(flatten(log_df, BIGINT_PLAN), "n") == {(1,): 1}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(
        Exception, match="bad_cast in view of 2025-03-01 at timestamp 0: n"
    ):
        flatten(make_log(spark, event(n="12.5")), BIGINT_PLAN).count()


def test_status_reports_error_type(spark):
    cases = {
        "+7": "ok",
        " 007\n": "ok",
        "": "bad_cast",
        "1e3": "bad_cast",
        "7\x00": "bad_cast",
    }
    duplicate_key_event = event(user="twice", entries=[entry("n", "x")] * 2)
    log_df = make_log(
        spark, duplicate_key_event, *[event(user=text, n=text) for text in cases]
    )
    statuses = (
        with_status(log_df, BIGINT_PLAN).select("user_pseudo_id", "status").collect()
    )
    assert dict(statuses) == {**cases, "twice": "repeated_key"}


def test_handles_casts_dst_gap_and_special_characters_in_keys(spark):
    params = [
        Param("a.b`c'", INT_SLOT, "BOOLEAN"),
        Param("secs", DOUBLE_SLOT, "DECIMAL(4,1)"),
    ]
    dst_gap_micros = 1_741_487_400_000_001
    log_df = make_log(
        spark, event(at=dst_gap_micros, entries=[entry("a.b`c'", 2)], secs=1.25)
    )
    row = flatten(log_df, TablePlan("view", params)).first()
    assert (row["a.b`c'"], row.secs) == (True, Decimal("1.3"))
    assert row.ts == datetime(2025, 3, 9, 2, 30, 0, 1)


@pytest.mark.parametrize(
    "plan",
    [
        TablePlan("view", [Param("a", "float_value")]),
        TablePlan("view", [Param("a", INT_SLOT, "int64")]),
        TablePlan("view", shape=TableShape(trailing_paths=["geo.planet"])),
    ],
)
def test_unknown_slots_types_and_fields_raise_spec_error(spark, plan):
    with pytest.raises(SpecError):
        flatten(make_log(spark), plan)


def test_flatten_together_matches_per_plan_flatten(spark, folders):
    data = DataFolder(spark, folders["awkward"])
    with flatten_together(data.log, data.raw_plans) as flat_dfs:
        for plan in data.raw_plans:
            expected_df = flatten(data.log, plan)
            assert flat_dfs[plan.event_name].schema == flat_schema(data.log, plan)
            assert expected_df.schema.toNullable() == flat_schema(data.log, plan)
            assert row_counts(flat_dfs[plan.event_name]) == row_counts(expected_df)


def test_reads_extra_slots_and_fields_from_extended_schema(spark, tmp_path):
    with_float = transform(
        "event_params", lambda p: p.withField("value.float_value", lit(0.5))
    )
    extended_df = make_log(spark, event(a=1)).withColumns(
        {"event_params": with_float, "shop": lit("x")}
    )
    extended_df.write.parquet(str(tmp_path / "log"))
    plan = TablePlan(
        "view", [Param("a", "float_value")], TableShape(trailing_paths=["shop"])
    )
    flat_df = flatten(open_log(spark, str(tmp_path / "log")), plan)
    assert row_counts(flat_df, "a", "shop") == {("0.5", "x"): 1}
