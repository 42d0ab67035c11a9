"""Partition-level table maintenance: reclustering, upserts, compaction and row deletion."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name, struct

from eventfold.functions.frames import distinct_values, union_by_name
from eventfold.functions.names import column
from eventfold.storage import Change, Table, load_once

Transform = Callable[[DataFrame], DataFrame]


def file_overlaps(table: Table, partitions: Collection | None = None) -> DataFrame:
    """Return `n_rows`, `n_files` and `n_overlapping` per partition of a clustered table.

    A file overlaps if its key range starts inside an earlier file's, so a lookup must scan both.
    """
    layout = table.definition.layout
    key = struct(*map(column, layout.cluster))
    window = Window.partitionBy(layout.partition).orderBy("first_key", "last_key")
    previous_max_key = F.max("last_key").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        table.read(partitions)
        .withColumn("_file", input_file_name())
        .groupBy(layout.partition, "_file")
        .agg(
            count("*").alias("n"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
        .withColumn("overlaps", col("first_key") < previous_max_key)
        .groupBy(layout.partition)
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_files"),
            count_if("overlaps").alias("n_overlapping"),
        )
    )


def recluster(table: Table, partitions: Collection | None = None) -> None:
    """Rewrite any of `partitions` (all by default) whose files overlap after appends.

    Every file is written sorted, so the other partitions are already clustered. Rows are staged
    first to prevent data loss on failure.
    """

    def build_change() -> Change:
        overlaps_df = file_overlaps(table, partitions).filter(col("n_overlapping") > 0)
        affected_partitions = distinct_values(
            overlaps_df, table.definition.layout.partition
        )
        return Change(table.read(affected_partitions), replacing=affected_partitions)

    load_once(table, None, build_change)


def upsert_totals(
    table: Table, df: DataFrame, combine: Transform, load_id: str
) -> None:
    """Upsert rows into an aggregate table once per `load_id`, rewriting only affected partitions.

    `combine` aggregates rows to one per key. The key must determine the row's partition.
    """

    def build_change() -> Change:
        affected = distinct_values(df, table.definition.layout.partition)
        return Change(
            combine(union_by_name([table.read(affected), df])), replacing=affected
        )

    load_once(table, load_id, build_change)


def compact(
    table: Table, combine: Transform, partitions: Collection | None = None
) -> None:
    """Rewrite `partitions` (all by default), combining appended rows into one row per key."""

    def build_change() -> Change:
        target_partitions = table.partitions() if partitions is None else partitions
        return Change(
            combine(table.read(target_partitions)), replacing=target_partitions
        )

    load_once(table, None, build_change)


def remove_rows(table: Table, doomed: Transform, spared: Transform) -> None:
    """Delete rows, rewriting only the partitions that contain them.

    `doomed` selects the rows to delete, and `spared` selects the rows to retain.
    """

    def build_change() -> Change:
        affected = distinct_values(
            doomed(table.read()), table.definition.layout.partition
        )
        return Change(spared(table.read(affected)), replacing=affected)

    load_once(table, None, build_change)
