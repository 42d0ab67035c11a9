"""Test the batch jobs on hand-built event logs."""

from dataclasses import replace
from datetime import datetime

import pytest

from eventfold.audits.reports import restatements
from eventfold.errors import SchemaMismatch, SpecError, TableExists
from eventfold.functions.params import INT_SLOT, STRING_SLOT
from eventfold.functions.times import DAY
from eventfold.jobs import daily, queries
from eventfold.jobs.copies import write_deduplicated, write_user_sample
from eventfold.jobs.identities import lookup_candidate_identities, identity_index
from eventfold.jobs.maintenance import recluster
from eventfold.jobs.profiles import (
    compact_profiles,
    create_profiles,
    read_profiles,
    update_profiles,
)
from eventfold.jobs.quarantine import create_with_quarantine
from eventfold.jobs.raw import create_raw_tables, merge_raw_tables, rebuild_raw_tables
from eventfold.jobs.reports import create_reports, refresh_reports
from eventfold.operators.dedupe import deduplicate
from eventfold.operators.events import with_app_id
from eventfold.plans import (
    Measure,
    Param,
    ReportPlan,
    Spec,
    TablePlan,
    TableShape,
    presets,
)
from eventfold.sources.log import LOG_SCHEMA
from eventfold.twins import get_reference_sql
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    row_counts,
    data_files,
    entry,
    event,
    make_log,
    run_sql,
)

VIEW, CLICK = (TablePlan(name, [presets.GROUP_ID]) for name in ("view", "click"))
VIEW_REPORT = ReportPlan(VIEW)
DUPLICATE_PARAMS = [entry("group_id", 1)] * 2


def test_no_tables_are_created_if_any_table_fails(spark, warehouse):
    log = make_log(spark, event(), event("click", entries=DUPLICATE_PARAMS))
    with pytest.raises(Exception, match="repeated_key in click"):
        create_raw_tables(warehouse, log, [VIEW, CLICK])
    with pytest.raises(SpecError, match="clashing table names"):
        create_raw_tables(warehouse, log, [VIEW, TablePlan("View")])
    with pytest.raises(SpecError, match="sum of text"):
        daily.create_all(
            warehouse,
            log,
            [VIEW],
            [replace(VIEW_REPORT, measures=[Measure("id", "ids")])],
        )
    create_raw_tables(warehouse, make_log(spark), [CLICK])
    with pytest.raises(TableExists):
        create_raw_tables(warehouse, log, [VIEW, CLICK])
    assert not warehouse.raw("view").exists()


def test_merge_skips_existing_keys_but_inserts_null_keys_and_batch_duplicates(
    spark, warehouse
):
    existing_events = [event(at=1), event(at=1, user=None)]
    create_raw_tables(warehouse, make_log(spark, *existing_events), [VIEW])
    batch_df = make_log(
        spark, *existing_events, event(at=1, day=DAY_2), event(at=2), event(at=2)
    )
    for n_nulls in (2, 3):
        merge_raw_tables(warehouse, batch_df, [VIEW])
        rows = row_counts(
            warehouse.raw("view").read(), "user_pseudo_id", "event_timestamp"
        )
        assert rows == {("u1", 1): 1, ("u1", 2): 2, (None, 1): n_nulls}


def test_merge_can_limit_matching_to_selected_partitions(spark, warehouse):
    log = make_log(spark, event(at=1), event(at=2, day=DAY_2))
    create_raw_tables(warehouse, log, [VIEW])
    merge_raw_tables(warehouse, log, [VIEW], stored_days=[DAY_2, DAY_3])
    assert row_counts(warehouse.raw("view").read(), "event_timestamp") == {
        (1,): 2,
        (2,): 1,
    }


def test_slot_change_blocks_merge_of_all_tables_until_rebuild(spark, warehouse):
    create_raw_tables(warehouse, make_log(spark), [VIEW, CLICK])
    changed_plan = TablePlan("click", [Param("group_id", STRING_SLOT, "BIGINT")])
    log = make_log(spark, event(), event("click", group_id="4"))
    with pytest.raises(SchemaMismatch, match="string_value of group_id, was int_value"):
        merge_raw_tables(warehouse, log, [VIEW, changed_plan])
    assert warehouse.raw("view").read().isEmpty()
    rebuild_raw_tables(warehouse, log, [changed_plan])
    merge_raw_tables(warehouse, log, [VIEW, changed_plan])
    assert row_counts(spark.table(str(warehouse.raw("click"))), "group_id") == {(4,): 1}


def test_refresh_ignores_other_dates_and_preserves_partition_on_failure(
    spark, warehouse
):
    create_reports(warehouse, make_log(spark, event(), event(day=DAY_2)), [VIEW_REPORT])
    log = make_log(spark, event(entries=DUPLICATE_PARAMS), *[event(day=DAY_2)] * 3)
    for _ in range(2):
        refresh_reports(warehouse, log, [VIEW_REPORT], [DAY_2])
    with pytest.raises(Exception, match="repeated_key"):
        refresh_reports(warehouse, log, [VIEW_REPORT], [DAY_1])
    rows = row_counts(warehouse.report("view").read(), "event_date", "view_times")
    assert rows == {(DAY_1, 1): 1, (DAY_2, 3): 1}


def test_catch_up_resumes_after_failure_between_merge_and_refresh(
    spark, monkeypatch, warehouse
):
    log = make_log(spark, event())
    arrival_times = [datetime(2025, 3, day, 23) for day in (2, 3)]
    rows = [
        {**event(at=1, user=user), "received_at": t}
        for t in arrival_times
        for user in ("u1", None)
    ]
    backlog_df = make_log(spark, *rows)
    daily.create_all(warehouse, log, [VIEW], [VIEW_REPORT])
    side_effects = iter([refresh_reports])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(daily, "refresh_reports", lambda *args: next(side_effects)(*args))
        daily.catch_up(warehouse, log, backlog_df, [VIEW], [VIEW_REPORT])
    for _ in range(2):
        history_df = daily.catch_up(
            warehouse, log, backlog_df, [VIEW], [VIEW_REPORT]
        ).read()
        loads = row_counts(history_df, "load_date", *daily.LOAD_COUNTS)
        assert loads == {(DAY_2, 2, 2, 3, 2): 1, (DAY_3, 2, 1, 4, 3): 1}
    with pytest.raises(SpecError, match="loaded with only 2 rows"):
        daily.catch_up(
            warehouse, log, backlog_df.union(backlog_df), [VIEW], [VIEW_REPORT]
        )


def test_merge_prunes_identity_index_by_week_and_skips_existing_data_files(
    spark, warehouse
):
    create_raw_tables(
        warehouse, make_log(spark, *[event(at=n * 7 * DAY) for n in range(5)]), [VIEW]
    )
    table = warehouse.raw("view")
    initial_files = data_files(table)
    merge_raw_tables(warehouse, make_log(spark, event(at=15 * DAY, day=DAY_2)), [VIEW])
    other_week_files = [
        f for f in data_files(identity_index(table)) if f.parent.name != "week=2"
    ]
    # Corrupt these files so that the merge fails if it reads any of them.
    for file in initial_files + other_week_files:
        file.write_bytes(b"damaged")
    incoming_events = [event(at=day * DAY, day=DAY_3) for day in (14, 15, 16)]
    merge_raw_tables(warehouse, make_log(spark, *incoming_events), [VIEW])
    assert len(other_week_files) == 4
    assert row_counts(table.read([DAY_3]), "event_timestamp") == {(16 * DAY,): 1}


def test_identity_index_stays_in_sync_after_recluster_and_rebuild(spark, warehouse):
    create_raw_tables(
        warehouse, make_log(spark, event(user="a"), event(user="z")), [VIEW]
    )
    table = warehouse.raw("view")
    probe_df = make_log(spark, event())
    merge_raw_tables(warehouse, make_log(spark, event(user="m")), [VIEW])
    recluster(table)
    assert row_counts(
        lookup_candidate_identities(table, probe_df), "user_pseudo_id"
    ) == {(u,): 1 for u in "amz"}
    rebuild_raw_tables(warehouse, make_log(spark, event(user="b")), [VIEW])
    assert row_counts(
        lookup_candidate_identities(table, probe_df), "user_pseudo_id"
    ) == {("b",): 1}


def test_event_names_are_sanitized_to_unique_table_names(spark, warehouse):
    names = ["view", "View", "ad-click", "ad click", "", "../up", "关卡"]
    plans = [TablePlan(name, shape=TableShape(rename_unsafe=True)) for name in names]
    create_raw_tables(warehouse, make_log(spark, *map(event, names)), plans)
    assert plans[0].table_name == "view"
    for plan in plans:
        assert row_counts(warehouse.raw(plan.table_name).read(), "event_name") == {
            (plan.event_name,): 1
        }


def test_unknown_keys_include_empty_string_but_not_null(spark, tmp_path, warehouse):
    (tmp_path / "catalog.csv").write_text(
        'event_name,key,slot\n,"",\n,,int_value\n,stray,\n'
    )
    run = daily.run_all(
        warehouse, *[make_log(spark)] * 2, str(tmp_path / "catalog.csv"), Spec()
    )
    assert row_counts(run.unknown_keys) == {("",): 1, ("stray",): 1}


def test_restatements_fail_on_invalid_event_outside_batch_dates(spark):
    log = make_log(spark, event(entries=DUPLICATE_PARAMS))
    batch_df = make_log(spark, event(day=DAY_2))
    with pytest.raises(Exception, match="repeated_key"):
        restatements(log, batch_df, VIEW_REPORT).collect()


def test_profile_updates_are_idempotent_and_late_rows_do_not_overwrite_newer_values(
    spark, warehouse
):
    table = warehouse.derived("profiles")
    create_profiles(table, make_log(spark, event(at=5, country="Newer"), event(at=9)))
    initial_files = data_files(table)
    for _ in range(2):
        update_profiles(table, make_log(spark, event(at=1, country="Late")), "first")
    profiles = row_counts(
        read_profiles(table), "n_events", "first_timestamp", "country"
    )
    assert profiles == {(3, 1, "Newer"): 1}
    update_profiles(table, make_log(spark, event(at=7, country="Newest")), "second")
    profiles = row_counts(read_profiles(table), "country", "first_load", "last_load")
    assert profiles == {("Newest", "history", "second"): 1}

    assert all(file.exists() for file in initial_files) and table.read().count() == 3
    before_compaction = row_counts(read_profiles(table))
    compact_profiles(table)
    assert (
        row_counts(read_profiles(table)) == before_compaction
        and table.read().count() == 1
    )


def test_invalid_events_are_quarantined_unchanged(spark, warehouse):
    plan = TablePlan(
        "view", [Param("n", STRING_SLOT, "INT"), Param("group_id", INT_SLOT)]
    )
    invalid_events = [event(n="n/a"), event(entries=DUPLICATE_PARAMS)]
    quarantine = create_with_quarantine(
        warehouse, make_log(spark, event(n="3"), *invalid_events), plan
    )
    assert row_counts(warehouse.raw("view").read(), "n") == {(3,): 1}
    assert row_counts(quarantine.read().drop("status")) == row_counts(
        make_log(spark, *invalid_events)
    )


def test_deduplication_keeps_earliest_arrival_unchanged(spark, warehouse):
    first_event = event(country="First", a=1)
    table = warehouse.derived("unique")
    write_deduplicated(
        table, make_log(spark, event(day=DAY_2, country="Second"), first_event)
    )
    assert row_counts(table.read(), *LOG_SCHEMA.names) == row_counts(
        make_log(spark, first_event)
    )


def test_deduplication_is_independent_of_row_order(spark):
    duplicates = [event(country=country, a=n) for country in "ba" for n in (2, 1)]
    results = [
        row_counts(deduplicate(with_app_id(make_log(spark, *rows)), ["received_at"]))
        for rows in (duplicates, duplicates[::-1])
    ]
    assert results[0] == results[1] and results[0].total() == 1


def test_user_sample_keeps_all_events_for_about_ten_percent_of_users(
    spark, folders, warehouse
):
    users = queries.sample_users(spark, folders["sf0.1"]).collect()
    sampled_ids = {user for user, _, in_sample in users if in_sample}
    assert abs(len(sampled_ids) - len(users) / 10) <= 1.5 * len(users) ** 0.5
    user_ids = [user for user, *_ in users[:100]]
    table = warehouse.derived("sample")
    write_user_sample(
        table,
        make_log(spark, *[event(user=user) for user in [None, *user_ids] * 2]),
        0.1,
    )
    assert row_counts(table.read(), "user_pseudo_id") == {
        (user,): 2 for user in sampled_ids.intersection(user_ids)
    }


def test_recluster_preserves_rows(spark, folders):
    partition_stats = queries.raw_table_recluster(spark, folders["awkward"]).toArrow()
    expected = run_sql(
        folders["awkward"], get_reference_sql(queries.raw_table_recluster, "_exact")
    )
    assert_same_rows(partition_stats.drop_columns("n_files"), expected)
    assert min(partition_stats["n_files"].to_pylist()) >= 1


def test_files_overlap_only_in_partitions_appended_to_by_merge(spark, folders):
    partitions = queries.raw_table_layout_audit(spark, folders["awkward"]).collect()
    merge_stats = run_sql(
        folders["awkward"], get_reference_sql(queries.raw_tables_merge)
    ).to_pylist()
    counts = {
        row["event_date"]: row for row in merge_stats if row["event_name"] == "purchase"
    }
    assert {p.event_date: p.n_rows for p in partitions} == {
        d: row["n_after"] for d, row in counts.items()
    }
    appended_dates = {
        day for day, row in counts.items() if row["n_before"] and row["n_inserted"]
    }
    assert {p.event_date for p in partitions if p.n_overlapping} == appended_dates
