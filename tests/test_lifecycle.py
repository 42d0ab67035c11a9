"""Test the jobs that modify existing warehouse data: erasure, retention and migration."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from eventfold.errors import SpecError
from eventfold.functions.params import INT_SLOT
from eventfold.jobs import admission, migration, queries, retention
from eventfold.jobs.daily import create_all
from eventfold.jobs.erasure import erase, erasure_requests
from eventfold.jobs.migration import migrate
from eventfold.jobs.raw import create_raw_tables, merge_raw_tables, rebuild_raw_tables
from eventfold.jobs.reports import refresh_reports
from eventfold.plans import Measure, Param, ReportPlan, TablePlan, presets
from eventfold.storage import Change, Load, Warehouse
from eventfold.twins import get_reference_sql
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    row_counts,
    data_files,
    event,
    local_path,
    make_log,
    run_sql,
)

VIEW, CLICK, QUEST = (
    TablePlan(name, (presets.GROUP_ID,)) for name in ("view", "click", "quest")
)
VIEW_REPORT = ReportPlan(VIEW)


@pytest.fixture
def log(spark):
    return make_log(
        spark,
        event(user="stays"),
        event(user="leaves", day=DAY_2),
        event(user=None, day=DAY_2),
        event(user="leaves", at=1, day=DAY_3),
        *[event("erase_request", user=user) for user in ("leaves", "leaves", None)],
    )


def files_containing(warehouse, text):
    files = local_path(warehouse.root).rglob("*.parquet")
    return [
        file for file in files if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_deletes_user_rows_without_rewriting_other_partitions(log, warehouse):
    create_all(warehouse, log, [VIEW], [VIEW_REPORT])
    table = warehouse.raw("view")
    report = warehouse.report("view")
    unaffected_files = [data_files(table)[0], data_files(report)[0]]
    for _ in range(2):
        erase(warehouse, log, [VIEW_REPORT], erasure_requests(log))
    users = [
        pq.read_table(file)["user_pseudo_id"].to_pylist() for file in data_files(table)
    ]
    assert users == [["stays"], [None]]
    assert row_counts(report.read(), "event_date", "view_times") == {
        (DAY_1, 1): 1,
        (DAY_2, 0): 1,
    }
    assert all(file.exists() for file in unaffected_files)


def test_erasure_covers_leftover_files_and_prevents_reingestion(
    log, monkeypatch, warehouse
):
    monkeypatch.setattr(admission, "MAX_BROADCAST_DIGESTS", 0)
    create_all(warehouse, log, [VIEW], [VIEW_REPORT])
    table = warehouse.raw("view")
    merge_raw_tables(warehouse, log, [VIEW])
    Load(table, "interrupted").stage(
        Change(table.read(), replacing=[DAY_1, DAY_2, DAY_3])
    )
    rebuild_raw_tables(warehouse, log, [VIEW])
    assert (
        len(table.leftovers()) == 2 and len(files_containing(warehouse, "leaves")) >= 6
    )
    n_other_user_files = len(files_containing(warehouse, "stays"))

    erase(warehouse, log, [VIEW_REPORT], erasure_requests(log))
    assert not files_containing(warehouse, "leaves")
    assert len(files_containing(warehouse, "stays")) == n_other_user_files

    merge_raw_tables(warehouse, log, [VIEW])
    rebuild_raw_tables(warehouse, log, [VIEW])
    refresh_reports(warehouse, log, [VIEW_REPORT], [DAY_1, DAY_2, DAY_3])
    assert not files_containing(warehouse, "leaves")
    counts = row_counts(warehouse.report("view").read(), "event_date", "view_times")
    assert counts == {(DAY_1, 1): 1, (DAY_2, 0): 1}


def test_expired_partitions_stay_excluded_after_interrupted_deletion(
    spark, monkeypatch, warehouse
):
    log = make_log(
        spark, event(user="old"), event(user="moved"), event(user="new", day=DAY_2)
    )
    create_raw_tables(warehouse, log, [VIEW])
    table = warehouse.raw("view")
    retained_file = data_files(table)[-1]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retention, "load_once", lambda *_: 1 / 0)
        retention.expire_days([table], 2, DAY_3)
    merge_raw_tables(
        warehouse, log.union(make_log(spark, event(user="moved", day=DAY_3))), [VIEW]
    )
    retention.expire_days([table], 30, DAY_3)
    merge_raw_tables(warehouse, log, [VIEW])
    rows = row_counts(table.read(), "user_pseudo_id", "event_date")
    assert rows == {("new", DAY_2): 1, ("moved", DAY_3): 1}
    assert retained_file.exists() and not files_containing(warehouse, "'old'")


def test_migration_writes_only_changed_tables_and_completes_on_retry(
    spark, monkeypatch, warehouse
):
    log = make_log(spark, event(x=4), event("click"), event("quest"))
    create_all(warehouse, log, [VIEW, CLICK], [VIEW_REPORT, ReportPlan(CLICK)])
    extended_plan = replace(VIEW, params=(*VIEW.params, Param("x", INT_SLOT, "INT")))
    table_plans = [extended_plan, CLICK, QUEST]
    report_plan = ReportPlan(extended_plan, ["x"], [Measure("x")])
    assert ReportPlan(extended_plan, ["x"]).recipe == VIEW_REPORT.recipe
    click_files = data_files(warehouse.raw("click"))

    with pytest.raises(SpecError, match="sum of text"):
        migrate(
            warehouse,
            log,
            table_plans,
            [replace(VIEW_REPORT, measures=[Measure("id", "ids")])],
        )
    assert not warehouse.raw("quest").exists()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(migration, "store_report", lambda *_: 1 / 0)
        migrate(warehouse, log, table_plans, [report_plan])
    assert row_counts(warehouse.report("view").read(), "view_times") == {(1,): 1}

    actions = migrate(warehouse, log, table_plans, [report_plan])
    assert {table: action for table, action in actions.items() if action != "kept"} == {
        ("report", "view"): "rebuilt",
        ("report", "click"): "retired",
    }
    assert row_counts(warehouse.raw("view").read(), "x") == row_counts(
        warehouse.report("view").read(), "x"
    )
    assert warehouse.raw("quest").read().count() == 1
    assert data_files(warehouse.raw("click")) == click_files


def test_migration_to_next_version_applies_expected_table_actions(spark, folders):
    result_df = queries.warehouse_migrate(spark, folders["sf0.001"])
    materialized_df = spark.createDataFrame(result_df.toArrow())
    expected = run_sql(
        folders["sf0.001"], get_reference_sql(queries.warehouse_migrate, "_counts")
    )
    active_raw_df = materialized_df.filter(
        (col("kind") == "raw") & (col("action") != "retired")
    )
    assert_same_rows(active_raw_df.select(expected.column_names).toArrow(), expected)
    actions = set(row_counts(materialized_df, "kind", "event_name", "action"))
    assert actions >= {
        ("raw", "quest_done", "created"),
        ("raw", "purchase", "rebuilt"),
        ("raw", "ad_tap", "kept"),
        ("report", "quest_done", "created"),
        ("report", "ad_tap", "rebuilt"),
        ("report", "ad_view", "kept"),
    }


def test_projects_in_shared_namespace_are_isolated(spark, warehouse):
    for project, n_events in (("north", 1), ("south", 2)):
        project_warehouse = Warehouse(
            spark, warehouse.root, warehouse.namespace, project
        )
        create_raw_tables(
            project_warehouse, make_log(spark, *[event()] * n_events), [VIEW]
        )
        assert (
            spark.table(f"{project}__raw_data_{warehouse.namespace}.view").count()
            == n_events
        )
    assert not warehouse.tables()
