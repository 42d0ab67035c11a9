"""Test that streaming output is independent of micro-batch boundaries and failure points."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from eventfold.errors import TableExists
from eventfold.functions.params import INT_SLOT
from eventfold.functions.times import DAY, MINUTE
from eventfold.jobs.erasure import erase
from eventfold.jobs.raw import create_raw_tables
from eventfold.operators.user_days import UserDayAggregator
from eventfold.plans import Measure, Param, ReportPlan, Spec, TablePlan, presets
from eventfold.storage import Layout, Load, Table
from eventfold.streaming import ad_pairs, catalog, monitors, sessions, tables
from eventfold.streaming.batches import foreach_batch
from eventfold.streaming.replay import Replay
from tests.helpers import DAY_1, DAY_2, DAY_3, row_counts, data_files, event, make_log

VIEW, CLICK = (TablePlan(name, [presets.GROUP_ID]) for name in ("view", "click"))


@pytest.fixture
def feed(spark, monkeypatch):
    """Return a function that feeds one micro-batch to a replay.

    If `stop_at` names a table, the query fails after writing to that table but before
    recording the load, and is then restarted.
    """

    def feed_batch(replay, *events, stop_at=None, before_restart=lambda: None):
        if stop_at is None:
            replay.feed(make_log(spark, *events), n_batches=1)
            return
        original_record = Load.record

        def record_or_fail(load):
            if load.table.name == stop_at:
                raise RuntimeError("stopped on purpose")
            original_record(load)

        expected_failure = pytest.raises(StreamingQueryException, match="on purpose")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(Load, "record", record_or_fail)
            replay.feed(make_log(spark, *events), n_batches=1)
        before_restart()
        replay.resume()

    return feed_batch


def test_failure_between_table_commits_does_not_duplicate_rows(spark, feed, warehouse):
    replay = Replay(spark, tables.append_to_raw_tables, warehouse, [VIEW, CLICK])
    feed(replay, event(), event(), event("click"), stop_at="click")
    assert [warehouse.raw(name).read().count() for name in ("view", "click")] == [2, 1]


def test_batches_from_new_checkpoint_are_not_skipped(spark, feed, warehouse):
    for _ in range(2):
        feed(Replay(spark, tables.append_to_raw_tables, warehouse, [VIEW]), event())
    assert warehouse.raw("view").read().count() == 2


def test_merge_recovers_from_mid_batch_failure_without_reading_old_partitions(
    spark, feed, warehouse
):
    create_raw_tables(warehouse, make_log(spark, event(at=1)), [VIEW])
    table = warehouse.raw("view")
    (existing_file,) = data_files(table)
    replay = Replay(spark, tables.merge_into_raw_table, warehouse, VIEW)
    incoming = [event(at=ts, day=DAY_2) for ts in (1, 2, 2)]
    feed(replay, *incoming, event(at=3, user=None, day=DAY_2), stop_at="view")
    # Corrupt the file so that the batch fails if it tries to read it.
    existing_file.write_bytes(b"damaged")
    feed(replay, *incoming, event(at=4, day=DAY_2), stop_at="view_identities")
    assert row_counts(table.read([DAY_2]), "event_timestamp") == {
        (2,): 1,
        (3,): 1,
        (4,): 1,
    }


def test_hourly_counts_recover_from_mid_batch_failure(spark, feed, warehouse):
    table = warehouse.derived("hourly")
    replay = Replay(spark, monitors.count_hourly, table)
    feed(replay, event(), event(at=60 * MINUTE))
    feed(replay, event(user=None), stop_at="hourly")
    assert row_counts(table.read(), "n_rows", "event_times") == {(2, 1): 1, (1, 1): 1}


def test_batch_recomputes_only_affected_non_erased_users(
    spark, feed, monkeypatch, warehouse
):
    plan = presets.REVENUE_REPORT
    replay = Replay(spark, tables.keep_report_current, warehouse, plan)
    params_by_user = {"u1": {"revenueCents": 5}, "u2": {}, "u3": {}}
    initial_events = [
        event("purchase", 5, user, group_id=2, **params)
        for user, params in params_by_user.items()
    ]
    feed(replay, *initial_events)
    log = make_log(spark, *initial_events)
    erase(warehouse, log, [plan], log.filter("user_pseudo_id = 'u3'"))

    recomputed_users = set()
    original_totals = UserDayAggregator.totals

    def spy_totals(aggregator, sums):
        recomputed_users.update(row_counts(sums, "user_pseudo_id"))
        return original_totals(aggregator, sums)

    monkeypatch.setattr(UserDayAggregator, "totals", spy_totals)
    late_events = [event("purchase", 1, user, group_id=7) for user in ("u1", "u3")]
    feed(replay, *late_events, stop_at="purchase_report_totals")
    assert recomputed_users == {("u1",)}
    rows = row_counts(
        warehouse.report("purchase").read(), "group_id", *plan.measure_names
    )
    assert rows == {(7, 2, 5, 1): 1, (2, 1, None, 1): 1}


@pytest.mark.parametrize("measures", [[], [Measure("event_timestamp", "last", "max")]])
def test_late_event_regroups_previously_aggregated_rows(
    spark, feed, warehouse, measures
):
    replay = Replay(
        spark, tables.keep_report_current, warehouse, ReportPlan(VIEW, (), measures)
    )
    feed(replay, event(at=5, group_id=2))
    assert row_counts(warehouse.report("view").read(), "group_id", "view_times") == {
        (2, 1): 1
    }
    feed(replay, event(at=1, group_id=7), stop_at="view_report_inputs")
    feed(replay, event("click"))
    assert row_counts(warehouse.report("view").read(), "group_id", "view_times") == {
        (7, 2): 1
    }


def test_late_event_merges_sessions_across_midnight(spark, feed, warehouse):
    table = warehouse.derived("sessions")
    replay = Replay(spark, sessions.keep_sessions, table)
    start, end = DAY - 20 * MINUTE, DAY + 40 * MINUTE
    feed(replay, event(at=start), event(at=end))
    assert sessions.read_sessions(table).count() == 2
    feed(replay, event(at=DAY + 10 * MINUTE), stop_at="sessions")
    merged = row_counts(
        sessions.read_sessions(table), "start_timestamp", "end_timestamp", "n_events"
    )
    assert merged == {(start, end, 3): 1}
    sessions.compact_sessions(table)
    assert table.partitions() == ["1970-01-02"] and table.read().count() == 1


def test_batch_updates_multi_day_session_without_rewriting_other_users(
    spark, feed, warehouse
):
    table = warehouse.derived("sessions")
    replay = Replay(spark, sessions.keep_sessions, table)
    feed(
        replay,
        event(user="other"),
        *[event(at=ts) for ts in range(0, 5 * DAY, 30 * MINUTE)]
    )
    existing_files = data_files(table)
    feed(replay, event(at=1))
    new_files = [str(file) for file in set(data_files(table)) - set(existing_files)]
    assert all(file.exists() for file in existing_files)
    assert row_counts(spark.read.parquet(*new_files), "user_pseudo_id") == {("u1",): 2}
    assert row_counts(sessions.read_sessions(table), "n_events") == {(241,): 1, (1,): 1}


def test_taps_join_to_late_arriving_views(spark, feed, warehouse):
    pairs_table = warehouse.derived("pairs")
    seen_table = warehouse.derived("seen")
    replay = Replay(spark, ad_pairs.pair_taps, pairs_table, seen_table)
    view_ts = DAY - 1
    delays = (-1, 0, 10 * MINUTE, 10 * MINUTE + 1)
    feed(
        replay,
        *[event("ad_tap", at=view_ts + d, requestId=1) for d in delays],
        stop_at="seen"
    )
    feed(replay, *[event("ad_view", at=view_ts, requestId=1)] * 2, stop_at="pairs")
    assert row_counts(pairs_table.read(), "tap_timestamp") == {
        (view_ts,): 2,
        (view_ts + 10 * MINUTE,): 2,
    }


def test_unknown_key_is_reported_once_without_double_counting(spark, feed, warehouse):
    totals_table = warehouse.derived("totals")
    notices_table = warehouse.derived("notices")
    spec = Spec(allowed_keys=["known"])
    replay = Replay(
        spark, monitors.watch_unknown_keys, spec, totals_table, notices_table
    )
    feed(replay, event(known=1, stray=1), stop_at="notices")
    feed(replay, event(stray=2), stop_at="totals")
    assert row_counts(notices_table.read(), "param_key") == {("stray",): 1}
    assert row_counts(totals_table.read(), "param_key", "n_entries") == {
        ("stray", 2): 1
    }


def test_plans_can_change_while_batch_is_partially_written(spark, feed, warehouse):
    plans = [VIEW]

    def extend_plans():
        plans[:] = [TablePlan("view", [presets.GROUP_ID, Param("x", INT_SLOT)]), CLICK]

    replay = Replay(spark, catalog.follow_catalog, warehouse, lambda: plans)
    feed(replay, event(x=1), event("click"))
    feed(
        replay, event(x=2), event("click"), stop_at="view", before_restart=extend_plans
    )
    feed(replay, event(x=3), stop_at="event_archive")
    assert row_counts(warehouse.raw("view").read(), "x") == {
        ("1",): 1,
        ("2",): 1,
        ("3",): 1,
    }
    assert warehouse.raw("click").read().count() == 2


def test_running_query_adds_column_immediately_and_backfills_by_day(
    spark, feed, warehouse
):
    plans, table = [VIEW], warehouse.raw("view")
    replay = Replay(spark, catalog.follow_catalog, warehouse, plans.copy)
    with replay.running() as query:
        feed(replay, *[event(day=day, x=day.day) for day in (DAY_1, DAY_2, DAY_3)])
        plans[:] = [TablePlan("view", [presets.GROUP_ID, Param("x", INT_SLOT, "INT")])]
        feed(replay, event(x=4))
        assert row_counts(spark.table(str(table)), "x") == {
            (None,): 2,
            (3,): 1,
            (4,): 1,
        }
        assert catalog.get_pending_backfill_days(table) == [str(DAY_2), str(DAY_1)]
        plans[:] = [TablePlan("view", [presets.GROUP_ID, Param("x", INT_SLOT)])]
        feed(replay, event(x=5))
        assert query.isActive
    catalog.backfill_history(warehouse, plans)
    assert row_counts(table.read(), "x") == {(x,): 1 for x in "12345"}


def test_replay_delivers_complete_periods_in_order_without_partitioned_write(
    spark, monkeypatch
):
    batches = []

    def collect_batches(events_df):
        return foreach_batch(
            events_df, lambda batch_df, _: batches.append(row_counts(batch_df))
        )

    def fail_on_partition_by(*_):
        pytest.fail("a partitioned write sorts the nested events")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", fail_on_partition_by)
    first_batch = [event(x=1), event("click", user=None)]
    second_batch = [event(day=DAY_3, x=2)] * 2
    Replay(spark, collect_batches).feed(
        make_log(spark, *second_batch, *first_batch), n_batches=3
    )
    assert batches == [
        row_counts(make_log(spark, *first_batch)),
        row_counts(make_log(spark, *second_batch)),
    ]


def test_batch_size_is_limited_by_max_bytes(spark, monkeypatch, warehouse):
    monkeypatch.setattr("eventfold.streaming.replay.MAX_BATCH_BYTES", 1)
    log = make_log(spark, *[event(day=day) for day in (DAY_1, DAY_2, DAY_3)])
    replay = Replay(spark, tables.append_to_raw_tables, warehouse, [VIEW])
    replay.feed(log.repartitionByRange(3, "event_date"), n_batches=1)
    assert row_counts(warehouse.raw("view").read(), "event_date") == row_counts(
        log, "event_date"
    )
    assert len((replay.checkpoint / "commits").children()) == 3


def test_archives_full_events_without_shuffle(spark, feed, monkeypatch, warehouse):
    shuffled_columns = set()
    original_arrange = Layout.arrange

    def spy_arrange(layout, df):
        shuffled_columns.update(df.columns)
        return original_arrange(layout, df)

    monkeypatch.setattr(Layout, "arrange", spy_arrange)
    events = [
        event(name, day=day, x=1)
        for name in ("view", "click")
        for day in (DAY_2, DAY_1)
    ]
    feed(Replay(spark, catalog.follow_catalog, warehouse, lambda: [VIEW]), *events)
    assert "group_id" in shuffled_columns and "event_params" not in shuffled_columns
    archive = warehouse.derived(catalog.ARCHIVE)
    assert archive.partitions() == [str(DAY_1), str(DAY_2)]
    assert row_counts(archive.read()) == row_counts(make_log(spark, *events))


def test_tables_backfilling_same_days_share_one_archive_read(
    spark, feed, monkeypatch, warehouse
):
    plans = []
    archive_reads = []
    original_read = Table.read
    replay = Replay(spark, catalog.follow_catalog, warehouse, plans.copy)
    feed(replay, event(group_id=1), event("click", group_id=2))
    plans[:] = [VIEW, CLICK]
    feed(replay, event(day=DAY_2, group_id=3))

    def spy_read(table, days=None):
        if table.name == catalog.ARCHIVE and days:
            archive_reads.append(list(days))
        return original_read(table, days)

    monkeypatch.setattr(Table, "read", spy_read)
    catalog.backfill_history(warehouse, plans)
    assert archive_reads == [[str(DAY_1)]]
    assert row_counts(warehouse.raw("view").read(), "group_id") == {(1,): 1, (3,): 1}
    assert row_counts(warehouse.raw("click").read(), "group_id") == {(2,): 1}


def test_reenabled_table_backfills_missed_events(spark, feed, warehouse):
    plans = []
    replay = Replay(spark, catalog.follow_catalog, warehouse, lambda: plans)
    for ts, active_plans in enumerate([[VIEW], [], [VIEW]]):
        plans[:] = active_plans
        feed(replay, event(at=ts))
    assert row_counts(warehouse.raw("view").read(), "event_timestamp") == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }


def test_rejects_existing_table_with_unarchived_history(spark, warehouse):
    create_raw_tables(warehouse, make_log(spark, event()), [VIEW])
    with pytest.raises(TableExists):
        Replay(spark, catalog.follow_catalog, warehouse, lambda: [VIEW]).resume()
