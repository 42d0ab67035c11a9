"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventfold.errors import SpecError
from eventfold.storage.paths import SharedPath

# Inputs with fewer splits than this are not coalesced.
MIN_WRITE_TASKS = 10_000


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return SharedPath(spark, configured_dir)
    if not sc.master.startswith("local"):
        raise SpecError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventfold-"))
    return SharedPath(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, label: str) -> SharedPath:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[SharedPath]:
    """Create a temporary directory and delete it when the context exits."""
    temp_dir = new_folder(spark, label)
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir.file_system.delete(temp_dir.hadoop_path, True)


def coalesce_for_write(rows: DataFrame) -> DataFrame:
    """Coalesce input splits, without a shuffle, so a large scan does not write a file per split."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(MIN_WRITE_TASKS, 4 * n_cores))


def materialize(rows: DataFrame, within: SharedPath | None = None) -> DataFrame:
    """Write rows to Parquet and read them back, to truncate lineage and provide size statistics."""
    spark = rows.sparkSession
    path = str((within or get_checkpoint_dir(spark)) / f"rows-{uuid4().hex}")
    coalesce_for_write(rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
