"""Test column derivation from the catalog and configuration, and configuration validation."""

import pytest

from eventfold.errors import SpecError
from eventfold.functions.frames import literal_rows
from eventfold.functions.names import leaf_name, suffix_duplicate_names, snake_case
from eventfold.functions.params import INT_SLOT, STRING_SLOT
from eventfold.plans import (
    Match,
    Measure,
    Param,
    ReportPlan,
    ReportRule,
    ReportShape,
    Spec,
    TablePlan,
    plan_event,
    plan_raw_tables,
    plan_reports,
    presets,
)


def make_catalog(spark, *rows):
    schema = "line_no BIGINT, event_name STRING, param_key STRING, value_type STRING"
    return literal_rows(
        spark, [(line_no, *row) for line_no, row in enumerate(rows)], schema
    )


def make_table_plan(*keys):
    return TablePlan("view", [Param(key, INT_SLOT) for key in keys])


@pytest.mark.parametrize(
    ("key", "name"),
    [
        ("levelNo", "level_no"),
        ("userID", "user_i_d"),
        ("Level", "_level"),
        ("a_B", "a__b"),
        ("Élan", "Élan"),
    ],
)
def test_snake_case_converts_only_ascii_uppercase(key, name):
    assert snake_case(key) == name


def test_only_exact_duplicate_names_are_suffixed():
    assert suffix_duplicate_names(["ad_idx", "ad_id", "ad_id"]) == [
        "ad_idx",
        "ad_id_0",
        "ad_id_1",
    ]


def test_leaf_name_returns_last_path_segment():
    assert [leaf_name(path) for path in ("a.b.c", "geo.city", "plain")] == [
        "c",
        "city",
        "plain",
    ]


def test_columns_follow_allowlist_and_spelling_variants_get_separate_columns():
    slots = {
        "boss_kind": INT_SLOT,
        "bossKind": STRING_SLOT,
        "stray": INT_SLOT,
        "lives": INT_SLOT,
    }
    spec = Spec(allowed_keys=("bossKind", "lives", "boss_kind", "unsent"))
    assert plan_event("view", slots, spec).param_columns == {
        "boss_kind_0": Param("bossKind", STRING_SLOT),
        "lives": Param("lives", INT_SLOT),
        "boss_kind_1": Param("boss_kind", INT_SLOT),
    }


def test_pinned_keys_are_prepended_in_reverse_and_replace_only_matching_slots():
    spec = Spec(
        ("x", "a", "b"), pinned={"a": INT_SLOT, "b": INT_SLOT}, param_types={"b": "INT"}
    )
    plan = plan_event("view", {"x": INT_SLOT, "a": INT_SLOT, "b": STRING_SLOT}, spec)
    assert plan.param_names == ["b_0", "a", "x", "b_1"]
    assert [param.cast_type for param in plan.params] == [
        "INT",
        "STRING",
        "STRING",
        "INT",
    ]


def test_last_valid_catalog_row_takes_precedence_and_excluded_events_keep_reports(
    spark,
):
    catalog_df = make_catalog(
        spark,
        ("view", "a", STRING_SLOT),
        ("view", "a", INT_SLOT),
        ("view", "a", "integer"),
        ("beat", "stray", INT_SLOT),
        ("broken", None, INT_SLOT),
        (None, "a", INT_SLOT),
    )
    spec = Spec(
        allowed_keys=("a",),
        ignored_keys=("a",),
        pinned={"group_id": INT_SLOT},
        excluded_events=("beat",),
        reports={"beat": ReportRule(), "uncataloged": ReportRule()},
    )
    (view_plan,) = plan_raw_tables(catalog_df, spec)
    assert view_plan.params == (Param("group_id", INT_SLOT), Param("a", INT_SLOT))
    assert [plan.event_name for plan in plan_reports(catalog_df, spec)] == ["beat"]


def test_dropped_keys_do_not_remove_suffixed_or_backfilled_columns():
    table_plan = make_table_plan("group_id", "adId", "ad_id", "itemId", "kept")
    plan = ReportPlan(table_plan, dropped_keys=("adId", "itemId", "group_id", "absent"))
    common_columns = ["event_date", "id", "platform"]
    assert plan.dimensions == [
        *common_columns,
        "ad_id_0",
        "ad_id_1",
        "kept",
        "country",
        "group_id",
    ]


def test_prefixes_select_all_matches_and_keep_base_column():
    plan = ReportPlan(presets.STORE_OPEN)
    assert plan.backfilled == ["country_hint", "country", "group_id_0", "group_id_1"]
    assert plan.cluster == ["id", "platform", "country", "group_id_0", "group_id_1"]


@pytest.mark.parametrize(
    ("build", "message"),
    [
        (lambda: make_table_plan("city"), "clashing"),
        (lambda: make_table_plan("a_0", "a", "a"), "clashing"),
        (lambda: make_table_plan("Él", "él"), "clashing"),
        (lambda: make_table_plan(""), "no name"),
        (lambda: ReportPlan(make_table_plan("x")), "'group_id' selects no column"),
        (
            lambda: ReportPlan(
                make_table_plan("group_id", "x"), measures=[Measure("x")]
            ),
            "clashing",
        ),
        (
            lambda: ReportPlan(presets.PURCHASE, shape=ReportShape(fields=["id"])),
            "event_date",
        ),
        (
            lambda: ReportPlan(presets.PURCHASE, shape=ReportShape(order=["clock"])),
            "clock",
        ),
        (lambda: Measure("x", func="sum(1); --"), "unsafe"),
        (lambda: Match(comparator="like"), "comparator"),
        (lambda: Match(comparator=["=", "="]), "one for each"),
        (lambda: Match(connective="xor"), "connective"),
        (lambda: Spec(allowed_keys=("a", "a")), "twice"),
        (lambda: Spec(excluded_events="view"), "must be a list"),
        (lambda: ReportRule(dropped_keys="itemId"), "must be a list"),
    ],
)
def test_invalid_configuration_raises_spec_error(build, message):
    with pytest.raises(SpecError, match=message):
        build()
