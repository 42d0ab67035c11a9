"""Test that failed writes preserve table data and that loads are idempotent."""

from contextlib import suppress
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from eventfold.errors import SchemaMismatch, SpecError, TableExists, TableMissing
from eventfold.functions.frames import literal_rows
from eventfold.jobs.maintenance import upsert_totals, file_overlaps, recluster
from eventfold.storage import (
    Change,
    Layout,
    Load,
    Warehouse,
    load_once,
    materialize,
    scratch,
)
from eventfold.storage.paths import SharedPath
from tests.helpers import DAY_1, DAY_2, DAY_3, row_counts, data_files, local_path

STORED = {(DAY_1, 1): 1, (DAY_2, 2): 1}


def make_df(spark, *rows):
    return literal_rows(spark, rows, "event_date DATE, n BIGINT")


def make_failing_df(spark):
    n = when(col("id") == 5, raise_error("broken on purpose")).otherwise(col("id"))
    return spark.range(8).select(lit(DAY_2).alias("event_date"), n.alias("n"))


def in_catalog(table):
    return row_counts(table.spark.table(str(table)), "event_date", "n")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.derived("numbers")
    table.create(make_df(spark, *STORED), Layout(cluster=("n",)))
    return table


def test_table_is_created_once_and_registered_in_catalog(spark, warehouse, table):
    assert in_catalog(table) == row_counts(table.read()) == STORED
    with pytest.raises(TableExists):
        table.create(make_df(spark))
    with pytest.raises(TableMissing):
        warehouse.derived("absent").read()


def test_failed_create_can_be_retried(spark, warehouse):
    table = warehouse.derived("numbers")
    with pytest.raises(Exception, match="on purpose"):
        table.create(make_failing_df(spark))
    assert not table.exists()
    table.create(make_df(spark))
    assert table.read().columns == ["event_date", "n"] and table.read().isEmpty()


@pytest.mark.parametrize("name", ["../up", "a b", "_hidden", "", "x`; DROP"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(SpecError, match="unsafe"):
        warehouse.raw(name)


def test_rejects_null_partition_value(spark, table):
    with pytest.raises(Exception, match="without event_date"):
        load_once(table, None, lambda: Change(make_df(spark, (None, 1))))


def test_namespace_cannot_map_to_two_locations(spark, tmp_path, warehouse, table):
    other_warehouse = Warehouse(spark, tmp_path / "elsewhere", warehouse.namespace)
    with pytest.raises(TableExists):
        other_warehouse.derived(table.name).create(make_df(spark))


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_partitions_overwrites_only_specified_dates(
    spark, configure, table, mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    untouched_file = data_files(table)[0]
    table.replace_partitions(make_df(spark, (DAY_1, 7), (DAY_3, 9)), [DAY_2, DAY_3])
    assert (
        in_catalog(table) == row_counts(table.read()) == {(DAY_1, 1): 1, (DAY_3, 9): 1}
    )
    assert table.partitions() == [str(DAY_1), str(DAY_3)]
    assert untouched_file.exists()


def test_failed_writes_preserve_existing_rows(spark, table):
    failing_writes = [
        lambda: table.replace_partitions(make_failing_df(spark), [DAY_1, DAY_2]),
        lambda: table.rebuild(make_failing_df(spark)),
        lambda: load_once(table, "load", lambda: Change(make_failing_df(spark))),
        lambda: load_once(
            table, "load", lambda: Change(make_failing_df(spark), [DAY_2])
        ),
    ]
    for write in failing_writes:
        with pytest.raises(Exception, match="on purpose"):
            write()
        assert in_catalog(table) == row_counts(table.read()) == STORED
    assert load_once(table, "load", lambda: Change(make_df(spark)))


def test_conform_reports_schema_differences(spark, table):
    df = literal_rows(spark, [], "event_date STRING, m INT")
    expected = "missing n bigint; event_date is string, expected date; unexpected m int"
    with pytest.raises(SchemaMismatch, match=expected):
        table.conform(df)


def test_table_recovers_from_dropped_catalog_entry(spark, warehouse, table):
    spark.sql(f"DROP TABLE {table}")
    reopened = Warehouse(spark, warehouse.root, warehouse.namespace).derived(table.name)
    reopened.replace_partitions(make_df(spark), [DAY_1])
    assert in_catalog(reopened) == {(DAY_2, 2): 1}


@pytest.mark.parametrize(
    "replacing", [None, [DAY_1, DAY_2, DAY_3]], ids=["append", "replace"]
)
@pytest.mark.parametrize("n_moves", range(4))
def test_interrupted_load_commits_exactly_once(
    spark, monkeypatch, table, replacing, n_moves
):
    def build_change():
        return Change(make_df(spark, (DAY_2, 5), (DAY_3, 6)), replacing)

    allowed_moves = iter(range(n_moves))
    original_move_to = SharedPath.move_to

    def move_or_interrupt(source, target):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(SharedPath, "move_to", move_or_interrupt)
        load_once(table, "a/b c", build_change)
    load_once(table, "a/b c", build_change)
    files = data_files(table)
    assert not load_once(table, "a/b c", build_change)
    assert data_files(table) == files
    retained_rows = {} if replacing else STORED
    assert (
        in_catalog(table)
        == row_counts(table.read())
        == {**retained_rows, (DAY_2, 5): 1, (DAY_3, 6): 1}
    )


def test_pending_load_commits_before_next_load_reads(spark, table):
    Load(table, "first").stage(Change(make_df(spark, (DAY_3, 3))))
    load_once(table, "double", lambda: Change(table.read()))
    assert row_counts(table.read()) == {(DAY_1, 1): 2, (DAY_2, 2): 2, (DAY_3, 3): 2}
    assert row_counts(Load(table, "first").appended_rows(), "n") == {(3,): 1}


def test_upsert_totals_is_idempotent(spark, table):
    def sum_by_date(df):
        return df.groupBy("event_date").agg(F.sum("n").alias("n"))

    for _ in range(2):
        upsert_totals(
            table, make_df(spark, (DAY_2, 8), (DAY_3, 9)), sum_by_date, "load"
        )
    assert row_counts(table.read()) == {(DAY_1, 1): 1, (DAY_2, 10): 1, (DAY_3, 9): 1}


def test_recluster_sorts_files_into_ranges_and_splits_skewed_key(
    spark, configure, table
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    day, skewed_key = date(2025, 4, 1), 500
    n = (
        when(col("id") % 2 == 0, skewed_key)
        .otherwise(col("id") * 7 % 1000)
        .cast("long")
    )
    df = spark.range(4000).select(lit(day).alias("event_date"), n.alias("n"))
    for _ in range(2):
        load_once(table, None, lambda: Change(df))
    rows_before = row_counts(table.read())
    clustered_file = data_files(table)[0]
    assert row_counts(
        file_overlaps(table).filter("n_overlapping > 0"), "event_date"
    ) == {(day,): 1}
    recluster(table)
    assert row_counts(table.read()) == rows_before and clustered_file.exists()
    assert file_overlaps(table).filter("n_overlapping > 0").isEmpty()
    files = [file for file in data_files(table) if str(day) in file.parent.name]
    values_per_file = sorted(
        (pq.read_table(f)["n"].to_pylist() for f in files), key=lambda v: (v[0], v[-1])
    )
    all_values = [value for values in values_per_file for value in values]
    assert all_values == sorted(all_values)
    assert sum(skewed_key in values for values in values_per_file) > 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    with scratch.temporary_folder(spark, "test") as folder:
        materialize(spark.range(1), folder)
    assert not local_path(folder).exists()


def test_materialize_limits_output_file_count(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MIN_WRITE_TASKS", 40)
    df = materialize(spark.range(0, 200, numPartitions=200))
    assert (len(df.inputFiles()), df.count()) == (40, 200)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SpecError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
