"""Helpers for building small event logs and comparing results."""

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventfold.sources.log import LOG_SCHEMA

DAY_1, DAY_2, DAY_3 = (date(2025, 3, day) for day in (1, 2, 3))
CONFIGURATION = [
    name + version
    for name in ("param_catalog", "key_rules", "event_rules")
    for version in ("", "_next")
]
TABLES = ["event_log", "event_increment", "event_export", *CONFIGURATION]
_SLOT_BY_TYPE = {str: "string_value", int: "int_value", float: "double_value"}


def entry(key, *values):
    """Build a parameter entry with each value in the field for its type."""
    return {
        "key": key,
        "value": {_SLOT_BY_TYPE[type(value)]: value for value in values},
    }


def event(name="view", at=0, user="u1", day=DAY_1, country=None, entries=(), **params):
    """Build a log row. `params` are appended to `entries`; `entries=None` gives a null list."""
    event_params = (
        None
        if entries is None
        else [*entries, *[entry(*item) for item in params.items()]]
    )
    return {
        "event_date": day,
        "event_timestamp": at,
        "event_name": name,
        "user_pseudo_id": user,
        "platform": "IOS",
        "app_info": {"id": "app", "version": "1"},
        "geo": {"country": country},
        "event_params": event_params,
        "received_at": datetime(day.year, day.month, day.day),
    }


def arrow_log(events):
    return pa.Table.from_pylist(list(events), to_arrow_schema(LOG_SCHEMA))


def make_log(spark, *events):
    return spark.createDataFrame(arrow_log(events), LOG_SCHEMA)


def write_tables(folder, **tables):
    """Write each list of rows to a Parquet table in the data folder."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows) if name in CONFIGURATION else arrow_log(rows)
        pq.write_table(table, folder / f"{name}.parquet")


def row_counts(df, *columns):
    """Count each distinct row, optionally on selected columns, for order-insensitive comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, (df.select(*columns) if columns else df).collect()))


def local_path(shared_path):
    return Path(urlparse(str(shared_path)).path)


def data_files(table):
    return sorted(local_path(table.folder).rglob("*.parquet"))


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(folder, sql):
    """Run a DuckDB query against a data folder's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order and with a tolerance for doubles."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows_are(df, expected):
    """Assert that a DataFrame's rows match the expected tuples, in any order."""
    actual = df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema))


def _sorted_rows(table):
    def sort_key(row):
        rounded = [
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is None, 0 if value is None else value) for value in rounded]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
