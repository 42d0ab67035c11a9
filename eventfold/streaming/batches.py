"""Read the event log as a stream and process its micro-batches with `foreachBatch`."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventfold.sources.log import LOG_SCHEMA
from eventfold.storage import materialize, temporary_folder

Handler = Callable[[DataFrame, str], object]


def read_log_stream(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream Parquet files from a directory using the declared log schema."""
    # By default Spark skips files more than a week older than the latest file it has seen.
    reader = (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFileAge", "36500d")
        .options(**options)
    )
    return reader.parquet(path).select(*LOG_SCHEMA.names)


def foreach_batch(stream_df: DataFrame, handler: Handler) -> DataStreamWriter:
    """Return a writer that calls `handler(batch_df, load_id)`, reusing the load id on retries.

    The load id includes the query id, so a new checkpoint's batches are not mistaken for old ones.
    Each batch is moved to the stream's parent session, where streaming has not disabled AQE.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        view = f"batch_{uuid4().hex}"
        batch_df.createGlobalTempView(view)
        try:
            global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
            handler(spark.table(f"{global_temp_db}.{view}"), f"{query_id}-{batch_id}")
        finally:
            spark.catalog.dropGlobalTempView(view)

    return stream_df.writeStream.foreachBatch(process_batch)


def previous_load_id(load_id: str) -> str:
    """Return the load id of the same query's previous batch."""
    query_id, _, batch_id = load_id.rpartition("-")
    return f"{query_id}-{int(batch_id) - 1}"


def foreach_materialized_batch(
    stream_df: DataFrame,
    handler: Handler,
    aggregate: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Like `foreach_batch`, but aggregate and materialize each batch to avoid recomputation."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with temporary_folder(batch_df.sparkSession, "batch") as temp_dir:
            handler(materialize(aggregate(batch_df), temp_dir), load_id)

    return foreach_batch(stream_df, process_batch)
