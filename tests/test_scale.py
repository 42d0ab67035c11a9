"""Test that query plans scale to large, skewed event logs."""

import re
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from eventfold.analytics import paths, sessions
from eventfold.audits.log import identity_collisions
from eventfold.audits.params import top_values
from eventfold.functions.params import SLOTS, explode_params, explode_first_params
from eventfold.jobs.copies import write_deduplicated
from eventfold.models import offers
from eventfold.operators import dedupe, joins, salts
from eventfold.operators.backfill import backfill
from eventfold.operators.flatten import flatten
from eventfold.operators.matching import find_new_rows
from eventfold.operators.report import build_daily_report, build_report_from_log
from eventfold.plans import Match, Param, TablePlan, presets
from eventfold.registry import discover_queries
from eventfold.sources.folder import DataFolder
from eventfold.storage import Layout, layout
from eventfold.twins import get_reference_sql
from tests.helpers import (
    DAY_2,
    assert_same_rows,
    row_counts,
    event,
    executed_plan,
    make_log,
    run_sql,
)

JVM_COMPILE_LIMIT = 8000


@pytest.fixture
def log(spark, folders):
    return DataFolder(spark, folders["sf0.001"]).log


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with 50% null keys and lower the AQE skew thresholds to 8 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )
    key = when(col("id") % 2 == 0, col("id")).alias("key")
    return spark.range(20_000).select(
        key, xxhash64("id").alias("event_timestamp"), "id"
    )


def test_flatten_uses_single_filtered_scan_without_shuffle(log):
    plan = executed_plan(flatten(log, presets.AD_VIEW))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )
    assert "EqualTo(event_name,ad_view)" in plan


def test_purchase_report_scans_once_and_shuffles_only_aggregates(configure, log):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(build_report_from_log(log, presets.PURCHASE_REPORT))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "Window" not in plan and "Join" not in plan
    read_schema = plan.partition("ReadSchema")[2]
    assert (
        "int_value" in read_schema
        and "string_value" not in read_schema
        and "device" not in read_schema
    )


@pytest.mark.parametrize("cast_type", ["STRING", "DECIMAL(12,1)"])
@pytest.mark.parametrize("width", [6, 7, 60])
def test_codegen_methods_stay_below_jit_limit(spark, log, width, cast_type):
    plan = TablePlan(
        "view", [Param(f"key{n}", SLOTS[n % 3], cast_type) for n in range(width)]
    )
    execution = flatten(log, plan)._jdf.queryExecution()
    code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JVM_COMPILE_LIMIT
    )


def test_backfill_splits_skewed_group(monkeypatch, configure, skewed):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    unsalted = row_counts(backfill(skewed, ["id"], within=["key"]))
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 500)
    backfilled_df = backfill(skewed, ["id"], within=["key"])
    assert row_counts(backfilled_df) == unsalted
    partition_sizes = Counter(
        pid for pid, _ in backfilled_df.select(spark_partition_id(), "id").collect()
    )
    assert len(partition_sizes) == 32 and max(partition_sizes.values()) < 20_000 / 4


@pytest.mark.parametrize(
    "match",
    [
        Match(["key"]),
        Match(["key", "id"], connective="or"),
        Match(["key", "id"], ["<=>", ">"]),
    ],
)
def test_matching_uses_skew_join_without_nested_loop(skewed, match):
    plan = executed_plan(find_new_rows(skewed, skewed.filter("id < 5000"), match))
    assert "skew=true" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def get_shuffle_inputs(df):
    """Return the child operator of each Exchange in the executed plan."""
    lines = executed_plan(df).splitlines()
    return [child for line, child in pairwise(lines) if "- Exchange " in line]


def n_shuffled_rows(df):
    """Execute `df` and return the total shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_records = metric.get().value() if metric.isDefined() else 0
        return n_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.debug.maxToStringFields": "99"})


def test_configured_reports_aggregate_before_shuffle(spark, folders, no_broadcasts):
    data = DataFolder(spark, folders["sf0.001"])
    for plan in data.report_plans:
        shuffle_inputs = get_shuffle_inputs(
            build_daily_report(flatten(data.log, plan.table), plan)
        )
        assert all("Aggregate" in node or "_is_row" in node for node in shuffle_inputs)
        assert not shuffle_inputs or "partial_" in shuffle_inputs[-1]


def test_collision_audit_scans_each_input_once_without_shuffling_params(
    log, no_broadcasts
):
    collisions_df = identity_collisions(log, log.filter("platform = 'IOS'"))
    assert executed_plan(collisions_df).count(
        "FileScan"
    ) == 2 and "Join" not in executed_plan(collisions_df)
    assert all(
        "Aggregate" in node and "event_params" not in node
        for node in get_shuffle_inputs(collisions_df)
    )


def test_distinct_date_and_payload_counts_do_not_expand_rows(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    existing = [event(at=ts, x=1) for ts in range(200)]
    incoming = [
        event(day=DAY_2, x=1),
        event(day=DAY_2, x=2),
        event(x=3),
        event(at=1, x=1),
    ]
    collisions_df = identity_collisions(
        make_log(spark, *existing), make_log(spark, *incoming)
    )
    assert 0 < n_shuffled_rows(collisions_df) <= 2 * len(existing + incoming)
    counts = row_counts(
        collisions_df,
        "event_timestamp",
        "n_log",
        "n_increment",
        "n_dates",
        "n_payloads",
    )
    assert counts == {(0, 1, 3, 2, 3): 1, (1, 1, 1, 1, 1): 1}


def test_deduplication_shuffles_once(log, monkeypatch, no_broadcasts, warehouse):
    writers, original_writer = [], Layout.writer
    monkeypatch.setattr(
        Layout,
        "writer",
        lambda *args: writers.append(original_writer(*args)) or writers[0],
    )
    write_deduplicated(warehouse.derived("unique"), log)
    (shuffle_input,) = get_shuffle_inputs(writers[0]._df)
    assert "partial_min" in shuffle_input


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_deduplication_shuffles_only_candidate_duplicates(
    spark, configure, monkeypatch, warehouse, filter_is_full
):
    configure({"spark.sql.adaptive.enabled": "false"})
    if filter_is_full:
        monkeypatch.setattr(dedupe, "N_FILTER_WORDS", 1)
    writers = []
    original_writer = Layout.writer
    table = warehouse.derived("unique")
    monkeypatch.setattr(
        Layout,
        "writer",
        lambda *args: writers.append(original_writer(*args)) or writers[0],
    )
    events = [event(at=ts, x=ts) for ts in range(1000)]
    write_deduplicated(
        table, make_log(spark, *events, *events[:100], *[event(user=None)] * 2)
    )
    expected = {("u1", ts, 2 if ts < 100 else 1): 1 for ts in range(1000)} | {
        (None, 0, 1): 2
    }
    assert (
        row_counts(table.read(), "user_pseudo_id", "event_timestamp", "n_copies")
        == expected
    )
    n_rows = n_shuffled_rows(writers[0]._df)
    assert n_rows > 900 if filter_is_full else 100 <= n_rows <= 200


def test_unsorted_write_preserves_rows_and_session_config(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    monkeypatch.setattr(layout, "MAX_OPEN_FILES", 3)
    df = spark.range(0, 50, 1, 1).selectExpr("id", "id % 5 AS part")
    original_conf = spark.conf.getAll
    writer = layout.unsorted_writer(df, "part")
    writer.parquet(str(tmp_path / "rows"))
    assert row_counts(spark.read.parquet(str(tmp_path / "rows"))) == row_counts(df)
    assert len(list(tmp_path.glob("rows/*/*.gz.parquet"))) == 5
    assert (
        writer._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == "3"
    )
    assert spark.conf.getAll == original_conf


def test_offer_ranking_join_shuffles_by_salted_tier_not_rank(
    log, monkeypatch, no_broadcasts
):
    plans = []
    original_materialize = offers.materialize

    def spy_materialize(df, *args):
        plans.append(executed_plan(df))
        return original_materialize(df, *args)

    monkeypatch.setattr(offers, "materialize", spy_materialize)
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 1)
    offers.recommend(offers.get_purchase_history(log, date.max))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plans[-1])
    assert any("tier" in key for key in shuffle_keys) and not any(
        "place" in key for key in shuffle_keys
    )
    assert all("_salt" in key for key in shuffle_keys if "tier" in key)


def test_top_values_uses_partial_window_group_limit(log):
    assert re.search(r"WindowGroupLimit .* Partial", executed_plan(top_values(log)))


@pytest.mark.parametrize("analysis", [sessions.sessions, paths.transitions])
def test_ordered_analyses_scan_once_and_aggregate_before_windows(log, analysis):
    plan = executed_plan(analysis(log))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan.partition("FileScan")[0].rpartition("Window")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_partitions_without_aqe(
    monkeypatch, configure, skewed, how
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 500)
    counts_df = (
        skewed.groupBy("key")
        .count()
        .filter("key > 10000" if how == "left_anti" else "true")
    )
    salted_df = joins.salted_join(skewed, counts_df, ["key"], how)
    assert row_counts(salted_df) == row_counts(
        joins.join_on(skewed, counts_df, ["key"], how)
    )
    assert max(row_counts(salted_df, spark_partition_id()).values()) < 20_000 / 4


@pytest.mark.parametrize(
    "name",
    [
        "backfill_first_value",
        "report_expression_measures",
        "new_events_any_match",
        "identity_collision_audit",
        "purchase_attribution",
        "purchase_funnel",
    ],
)
def test_results_match_reference_sql_when_most_keys_are_salted(
    spark, folders, monkeypatch, name
):
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 1)
    query = discover_queries()[name]
    folder = folders["awkward"]
    assert_same_rows(
        query(spark, folder).toArrow(), run_sql(folder, get_reference_sql(query))
    )


def test_key_audits_prune_value_columns(configure, log):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    for keys_df in (
        explode_params(log, slots=()),
        explode_first_params(log, lit(True)).select("param_key"),
    ):
        assert "_value" not in executed_plan(keys_df).partition("ReadSchema")[2]
