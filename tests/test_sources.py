"""Test the readers for catalogs, configuration files, event logs and JSON Lines exports."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, struct

from eventfold.errors import SchemaMismatch, SpecError
from eventfold.functions.frames import literal_rows
from eventfold.plans import ReportRule, Spec
from eventfold.sources.catalog import CATALOG_COLUMNS, read_catalog, write_catalog
from eventfold.sources.export import ingest_lines, parse_lines
from eventfold.sources.log import checked_log, read_staged_log, stage_log
from eventfold.sources.rules import read_spec
from tests.helpers import row_counts, entry, event, make_log

VALID_EVENT = {
    "event_date": "2025-03-01",
    "event_timestamp": 1,
    "event_name": "view",
    "received_at": "2025-03-09T02:30:00.5",
}


def line(**overrides):
    return json.dumps({**VALID_EVENT, **overrides})


def line_with_param_value(**value):
    return line(event_params=[{"key": "k", "value": value}])


def make_lines_df(spark, lines):
    rows = [("f", text) for text in lines]
    return literal_rows(spark, rows, "file_name STRING, line_text STRING")


def test_read_catalog_resolves_columns_by_name_and_position(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text(
        'k.1,event_name,s,note\r\nb,view,int_value,x\r\n"",,odd,y\r\n', newline=""
    )
    rows = read_catalog(spark, str(path)).collect()
    assert rows == [(1, "view", "b", "int_value"), (2, None, None, "odd")]


def test_read_catalog_accepts_byte_order_mark(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text("event_name,key,slot\nview,b,int_value\n", encoding="utf-8-sig")
    assert read_catalog(spark, str(path)).collect() == [(1, "view", "b", "int_value")]


def test_catalog_round_trip_preserves_text_and_order(spark, tmp_path):
    keys = [" padded ", 'size,"px"', "back\\", '\\"', "two\nlines", "关卡"]
    keys += ["#hash", "NULL", None, "twice", "twice"]
    rows = [(n, key, key, "int_value") for n, key in enumerate(keys, start=1)]
    schema = "line_no BIGINT, " + ", ".join(
        f"{name} STRING" for name in CATALOG_COLUMNS
    )
    path = str(tmp_path / "catalog")
    write_catalog(literal_rows(spark, rows[::-1], schema), path, order=["line_no"])
    assert read_catalog(spark, path).collect() == rows


@pytest.mark.parametrize("header", ["event_name,key", "name,key,slot", ""])
def test_read_catalog_rejects_missing_required_columns(spark, tmp_path, header):
    (tmp_path / "catalog.csv").write_text(f"{header}\n")
    with pytest.raises(SpecError, match="needs event_name"):
        read_catalog(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text", ["{", '{"allowed": []}', '{"reports": {"view": {"pop": []}}}']
)
def test_read_spec_rejects_malformed_json_and_unknown_keys(spark, tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(SpecError):
        read_spec(spark, str(tmp_path / "config.json"))


def test_log_schema_check_reports_nested_mismatches_and_ignores_field_order(spark):
    log = make_log(spark, event(country="Here"))
    with pytest.raises(
        SchemaMismatch, match="missing geo.city string; geo.country is int"
    ):
        checked_log(log.withColumn("geo", struct(lit(1).alias("country"))))
    assert row_counts(
        checked_log(log.withColumn("geo", struct("geo.city", "geo.country")))
    ) == row_counts(log)


def test_staged_log_round_trip_preserves_included_events(spark, tmp_path):
    included = [
        event(name, a=1) for name in ("", "007", "a/b=c%", "View", "view", "reported")
    ]
    spec = Spec(
        excluded_events=("unused", "reported"), reports={"reported": ReportRule()}
    )
    stage_log(
        str(tmp_path / "log"),
        spec,
        make_log(spark, *included),
        make_log(spark, event("unused")),
    )
    assert row_counts(read_staged_log(spark, str(tmp_path / "log"))) == row_counts(
        make_log(spark, *included)
    )


def test_parse_lines_reports_rejection_reasons(spark):
    # The malformed records are synthetic.
    expected_reasons = {
        line(): None,
        f"  {line(consent={'ads': [1]}, geo=None, platform=None, EVENT_NAME=5)} ": None,
        line(event_params=[None, {}, {"value": {"other": 1}}]): None,
        line_with_param_value(double_value=3): None,
        None: "blank line",
        " \t": "blank line",
        "null": "not one JSON object",
        "7": "not one JSON object",
        f"[{line()}]": "not one JSON object",
        line()[:-1]: "not one JSON object",
        f"{line()} x": "not one JSON object",
        f"{line()},{line()}": "not one JSON object",
        f"{line()}]}}": "not one JSON object",
        line().replace('"', "'"): "not one JSON object",
        line_with_param_value(double_value=float("nan")): "not one JSON object",
        line(event_name=None): "missing event_name",
        line(event_name=5): "invalid event_name",
        line(event_date="2025-02-30"): "invalid event_date",
        line(event_date="2025-3-1"): "invalid event_date",
        line(event_timestamp="1"): "invalid event_timestamp",
        line(event_timestamp=1.0): "invalid event_timestamp",
        line(event_timestamp=2**63): "invalid event_timestamp",
        line(received_at="2025-03-01"): "invalid received_at",
        line(received_at="2025-03-01 10:00"): "invalid received_at",
        line(received_at="2025-03-01T25:00:00"): "invalid received_at",
        line(geo={"country": ["x"]}): "invalid geo",
        line(geo=""): "invalid object or list",
        line(geo=[]): "invalid object or list",
        line(event_params={"key": "k"}): "invalid object or list",
        line(event_params=["k"]): "invalid object or list",
        line_with_param_value(string_value=True): "invalid event_params",
        line_with_param_value(int_value="7"): "invalid event_params",
        line_with_param_value(double_value="NaN"): "invalid event_params",
    }
    parsed = parse_lines(make_lines_df(spark, expected_reasons)).collect()
    assert {row.line_text: row.reason for row in parsed} == expected_reasons
    assert all((row.event is None) == (row.reason is not None) for row in parsed)


def test_received_at_is_utc_regardless_of_session_timezone(spark):
    lines_df = make_lines_df(
        spark, [line(), line(received_at="2025-03-09T04:30:00.5+02:00")]
    )
    expected_utc = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    assert row_counts(parse_lines(lines_df), "event.received_at") == {
        (expected_utc,): 2
    }


def test_ingest_preserves_valid_events_and_quarantines_invalid_lines(
    spark, tmp_path, warehouse
):
    valid_event = event(
        user='é"\n😀', entries=[entry("id", 2**63 - 1), entry("d", 0.1 + 0.2)], empty=""
    )
    lines_df = make_lines_df(
        spark, [json.dumps(valid_event, default=lambda dt: dt.isoformat()), "oops"]
    )
    ingest_lines(lines_df, warehouse.derived("log"), str(tmp_path / "rejected"))
    assert row_counts(warehouse.derived("log").read()) == row_counts(
        make_log(spark, valid_event)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert row_counts(rejected_df) == {("f", "oops", "not one JSON object"): 1}
