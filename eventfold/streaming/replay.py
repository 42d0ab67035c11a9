"""Replay stored events through a streaming job, to test it or to backfill history."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventfold.functions.frames import distinct_values
from eventfold.functions.times import utc_micros
from eventfold.session import map_concurrently
from eventfold.storage import new_folder, temporary_folder
from eventfold.streaming.batches import read_log_stream

MAX_BATCH_BYTES = 64 << 30


class Replay:
    """Runs `job(stream, *job_args)` over several batches, restarting it from its checkpoint.

    Events are written to a landing directory in arrival order, regardless of volume. Each batch
    processes the available files, up to `MAX_BATCH_BYTES`.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Callable[..., DataStreamWriter],
        *job_args: object,
    ) -> None:
        self.spark = spark
        self.job = job
        self.arguments = job_args
        self.checkpoint = new_folder(spark, "checkpoint")
        self.landing = new_folder(spark, "landing")
        self.landing.make_folder()
        self._running: StreamingQuery | None = None

    def feed(self, df: DataFrame, n_batches: int = 3) -> None:
        """Split events into equal-length `received_at` periods, then land and process each in turn.

        Each period is written by a separate scan. A single write partitioned by period would sort
        the nested rows and spill several times the log's size to disk.
        """
        bounds = df.agg(
            utc_micros(F.min("received_at")), utc_micros(F.max("received_at"))
        ).first()
        min_micros, max_micros = (bound or 0 for bound in bounds)
        period_micros = (max_micros - min_micros) // n_batches + 1
        period = floor((utc_micros(col("received_at")) - min_micros) / period_micros)
        non_empty_periods = distinct_values(df, period.alias("period"))
        with temporary_folder(self.spark, "waiting") as temp_dir:
            staging_dirs = {
                index: temp_dir / f"period-{index}" for index in non_empty_periods
            }

            def stage_period(index: int) -> None:
                df.filter(period == index).write.parquet(str(staging_dirs[index]))

            map_concurrently(self.spark, stage_period, staging_dirs)
            for index in range(n_batches):
                if index in staging_dirs:
                    staging_dirs[index].move_to(self.landing / uuid4().hex)
                self.resume()

    def resume(self) -> None:
        """Process all available files, starting and stopping a query if none is running."""
        if self._running:
            # The first call may return based on a listing taken before the new files landed.
            for _ in range(2):
                self._running.processAllAvailable()
        else:
            self._start(availableNow=True).awaitTermination()

    @contextmanager
    def running(self) -> Iterator[StreamingQuery]:
        """Keep one query running until the context exits, instead of restarting the job."""
        self._running = self._start(processingTime="100 milliseconds")
        try:
            yield self._running
        finally:
            self._running.stop()
            self._running = None

    def _start(self, **trigger: object) -> StreamingQuery:
        options = {"recursiveFileLookup": True, "maxBytesPerTrigger": MAX_BATCH_BYTES}
        events = read_log_stream(self.spark, str(self.landing), **options)
        writer = self.job(events, *self.arguments)
        return writer.trigger(**trigger).start(checkpointLocation=str(self.checkpoint))
