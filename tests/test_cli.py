"""Tests for the CLI, using the example catalog and configuration."""

import json
import os
import shutil
import time
from pathlib import Path

import pytest

from eventfold.cli import main
from eventfold.jobs.erasure import erasure_requests
from eventfold.operators.events import filter_events
from eventfold.registry import describe_query, discover_queries
from eventfold.sources.catalog import read_catalog
from eventfold.sources.folder import DataFolder
from eventfold.sources.log import open_log
from tests.helpers import DAY_1, DAY_2, row_counts, data_files, event, make_log

EXAMPLES = Path(__file__).parent.parent / "examples"
CONFIG = f"--config={EXAMPLES / 'config.json'}"


@pytest.fixture
def data(spark, folders):
    return DataFolder(spark, folders["awkward"])


@pytest.fixture
def run(warehouse, data):
    def run_command(name, *options, **tables):
        input_args = [
            f"--{option}={data.path}/{table}.parquet"
            for option, table in tables.items()
        ]
        warehouse_args = [
            f"--location={warehouse.root}",
            f"--namespace={warehouse.namespace}",
        ]
        main(
            [
                name,
                f"--catalog={EXAMPLES / 'catalog.csv'}",
                CONFIG,
                *warehouse_args,
                *input_args,
                *options,
            ]
        )

    return run_command


def test_warehouse_lifecycle(capsys, data, run, warehouse):
    purchases = warehouse.raw("purchase")
    run("create", log="event_log")
    assert purchases.read().count() == filter_events(data.log, "purchase").count()
    assert (
        warehouse.report("heartbeat").exists()
        and not warehouse.raw("heartbeat").exists()
    )
    with pytest.raises(SystemExit):
        run("run", log="event_log", delivery="event_increment")
    assert "exists already" in capsys.readouterr().err

    run("catch-up", log="event_log", delivery="event_increment")
    merged_rows = row_counts(purchases.read())
    run("merge", "--load-id=again", delivery="event_increment")
    run("recluster", "--dates", "2025-03-23")
    assert row_counts(purchases.read()) == merged_rows

    assert "2025-03-24" in warehouse.report("purchase").partitions()
    run("refresh", "--dates", "2025-03-24", log="event_log")
    assert "2025-03-24" not in warehouse.report("purchase").partitions()

    run("erase", log="event_log")
    assert purchases.read().join(erasure_requests(data.log), "user_pseudo_id").isEmpty()


def test_migrate_adds_event_type_and_key_from_log_table(
    spark, capsys, tmp_path, warehouse
):
    catalog = tmp_path / "catalog.csv"
    config = tmp_path / "config.json"
    rules = {
        "allowed_keys": ["questNo", "couponCode"],
        "pinned": {"group_id": "int_value"},
    }
    config.write_text(json.dumps({**rules, "reports": {"purchase": {}}}))
    catalog.write_text(
        "event_name,key,slot\npurchase,itemId,int_value\nlogin,method,int_value\n"
    )
    old = [
        event("purchase", couponCode="A"),
        event("login"),
        event("quest_done", questNo=1),
    ]
    new = [
        event("purchase", at=1, day=DAY_2, couponCode="B"),
        event("quest_done", 1, questNo=2),
    ]
    make_log(spark, *old).write.saveAsTable(f"{warehouse.namespace}_log")
    make_log(spark, *old, *new).write.parquet(str(tmp_path / "delivery"))
    log_arg = f"--log=table:{warehouse.namespace}_log"
    delivery_arg = f"--delivery={tmp_path / 'delivery'}"
    warehouse_args = [
        f"--location={warehouse.root}",
        f"--namespace={warehouse.namespace}",
    ]
    common_args = [f"--catalog={catalog}", f"--config={config}", *warehouse_args]
    main(["create", *common_args, log_arg])
    login_files = data_files(warehouse.raw("login"))

    with catalog.open("a") as catalog_file:
        catalog_file.write(
            "quest_done,questNo,int_value\npurchase,couponCode,string_value\n"
        )
    with pytest.raises(SystemExit):
        main(["merge", *common_args, delivery_arg])
    assert "unexpected coupon_code" in capsys.readouterr().err
    main(["migrate", *common_args, log_arg])
    main(["merge", *common_args, delivery_arg])
    assert row_counts(warehouse.raw("quest_done").read(), "quest_no") == {
        ("1",): 1,
        ("2",): 1,
    }
    assert row_counts(warehouse.raw("purchase").read(), "coupon_code") == {
        ("A",): 1,
        ("B",): 1,
    }
    assert row_counts(warehouse.report("purchase").read(), "coupon_code") == {("A",): 1}
    assert data_files(warehouse.raw("login")) == login_files

    main(["expire", *warehouse_args, "--keep-days=1", f"--from-date={DAY_2}"])
    assert row_counts(warehouse.raw("purchase").read(), "coupon_code") == {("B",): 1}


def test_discovered_catalog_can_be_audited(spark, data, tmp_path):
    main(
        [
            "discover",
            f"--log={data.path}/event_log.parquet",
            f"--out={tmp_path / 'catalog'}",
        ]
    )
    main(
        [
            "audit",
            f"--catalog={tmp_path / 'catalog'}",
            CONFIG,
            f"--out={tmp_path / 'keys'}",
        ]
    )
    unknown_keys = row_counts(spark.read.csv(str(tmp_path / "keys"), header=True))
    assert ("loadSecs",) in unknown_keys and ("itemId",) not in unknown_keys


def test_stream_processes_each_file_once_regardless_of_age(
    data, run, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for path, age_seconds in ((data.delivery_path, 0), (data.log_path, 365 * 86_400)):
        os.utime(shutil.copy(path, landing_dir), (time.time() - age_seconds,) * 2)
        run("stream", f"--log={landing_dir}", f"--checkpoint={tmp_path / 'checkpoint'}")
    ad_views_df = filter_events(data.grown_log, "ad_view")
    assert warehouse.raw("ad_view").read().count() == ad_views_df.count()


def test_extend_preserves_existing_catalog_rows(spark, data, tmp_path):
    old = str(EXAMPLES / "catalog.csv")
    new = str(tmp_path / "catalog")
    main(
        [
            "extend",
            f"--catalog={old}",
            f"--delivery={data.delivery_path}",
            f"--out={new}",
        ]
    )
    before, after = (
        read_catalog(spark, path).drop("line_no").collect() for path in (old, new)
    )
    assert after[: len(before)] == before
    assert ("level_end", "score", "int_value") in after
    assert len({row[:2] for row in after}) == len(after)


def test_runs_query_by_name(capsys, spark, data, tmp_path):
    path_args = [f"--data={data.path}", f"--out={tmp_path / 'result'}"]
    with pytest.raises(SystemExit):
        main(["query", "--name=misspelt", *path_args])
    assert "scan_event_log: Every event" in capsys.readouterr().err
    main(["query", "--name=scan_event_log", *path_args])
    assert spark.read.parquet(str(tmp_path / "result")).count() == data.log.count()


def test_query_docs_are_up_to_date():
    markdown = (EXAMPLES.parent / "docs" / "queries.md").read_text("utf-8")
    expected = [
        f"- `{name}`: {describe_query(query)}"
        for name, query in discover_queries().items()
    ]
    assert [line for line in markdown.splitlines() if line.startswith("- ")] == expected


def test_ingest_converts_json_export_to_event_log(spark, tmp_path, warehouse):
    valid_line = json.dumps(event(a=1), default=lambda value: value.isoformat())
    (tmp_path / "day.json").write_text(f"{valid_line}\nnot JSON\n")
    warehouse_args = [
        f"--location={warehouse.root}",
        f"--namespace={warehouse.namespace}",
    ]
    main(
        ["ingest", f"--export={tmp_path / 'day.json'}", *warehouse_args, "--table=day"]
    )
    assert row_counts(
        open_log(spark, str(warehouse.derived("day").folder)), "event_date"
    ) == {(DAY_1,): 1}
    rejected_df = spark.read.parquet(warehouse.listing("day_rejected"))
    assert row_counts(rejected_df, "file_name", "line_text") == {
        ("day.json", "not JSON"): 1
    }
