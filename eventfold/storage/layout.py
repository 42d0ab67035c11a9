"""Partitioning and clustering of a table's data files."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import isnull, raise_error, spark_partition_id, when

from eventfold.errors import SpecError
from eventfold.functions.names import column, quoted

# Each open Parquet writer buffers its current row group in task memory.
MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class Layout:
    """A table's date or numeric `partition` column and the `cluster` columns that sort its files."""

    partition: str = "event_date"
    cluster: Sequence[str] = ()

    def require_columns(self, columns: Sequence[str], table_label: str) -> None:
        """Raise `SpecError` if a partition or clustering column is missing from `columns`."""
        missing = [
            name for name in (self.partition, *self.cluster) if name not in columns
        ]
        if missing:
            raise SpecError(
                f"{table_label} cannot be laid out by unknown columns: {', '.join(missing)}"
            )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort rows for writing, or just rebalance them if `cluster` is empty.

        Tasks are evenly sized, and their key ranges overlap only at the boundaries. The input
        partition ID is the last range key. It spreads a skewed key across many files and, unlike a
        random salt, is deterministic across task retries.
        """
        if not self.cluster:
            return df.hint("rebalance", self.partition)
        sort_cols = [column(name) for name in (self.partition, *self.cluster)]
        return (
            df.withColumn("_input_partition", spark_partition_id())
            .repartitionByRange(*sort_cols, "_input_partition")
            .drop("_input_partition")
            .sortWithinPartitions(*sort_cols)
        )

    def writer(self, df: DataFrame, shuffle: bool = True) -> DataFrameWriter:
        """Return a writer that applies this layout. A null partition value fails the job.

        With `shuffle=False`, rows are not repartitioned and each task writes one file per partition.
        """
        null_error = raise_error(f"a row without {self.partition} cannot be stored")
        validated_df = df.filter(
            when(isnull(quoted(self.partition)), null_error).otherwise(True)
        )
        if not shuffle:
            return unsorted_writer(validated_df, self.partition)
        return self.arrange(validated_df).write.partitionBy(self.partition)


def unsorted_writer(df: DataFrame, partition: str) -> DataFrameWriter:
    """Return a partitioned writer whose tasks keep one file open per partition instead of sorting.

    An input split can be too large to sort in memory. A task falls back to sorting its remaining
    rows only after reaching `MAX_OPEN_FILES`. That limit is a session config, so the write uses an
    isolated session to avoid affecting concurrent jobs.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    df.createGlobalTempView(view_name)
    try:
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        return write_session.table(f"{global_temp_db}.{view_name}").write.partitionBy(
            partition
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
