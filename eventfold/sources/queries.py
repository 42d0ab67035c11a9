"""Built-in queries that run each reader and log writer against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from eventfold.functions.aggregates import total
from eventfold.functions.params import INT_SLOT, KEYS, param
from eventfold.operators.events import with_app_id
from eventfold.plans.spec import IDENTITY, USER
from eventfold.sources.catalog import discover_catalog, write_catalog
from eventfold.sources.export import ingest_lines
from eventfold.sources.folder import DataFolder
from eventfold.sources.log import read_staged_log, stage_log
from eventfold.storage import Warehouse, materialize, new_folder


def scan_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's key columns, date, arrival time and parameter count."""
    log = with_app_id(DataFolder(spark, sf_dir).log)
    return log.select(
        *IDENTITY, "event_date", "received_at", array_size(KEYS).alias("n_params")
    )


def discover_param_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the catalog from the log, write it as CSV and return usage statistics for each row."""
    catalog = materialize(discover_catalog(DataFolder(spark, sf_dir).log))
    write_catalog(catalog, str(new_folder(spark, "catalog")))
    return catalog.drop("line_no")


def ingest_event_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid export lines, quarantine the rest and return each line's ingestion status."""
    warehouse = Warehouse.scratch(spark)
    is_accepted = isnull("reason")
    return ingest_lines(
        DataFolder(spark, sf_dir).export,
        warehouse.derived("event_log"),
        warehouse.listing("rejected_lines"),
        "line_id",
        is_accepted.alias("accepted"),
        "event_date",
        "event_timestamp",
        "event_name",
        USER,
        "app_info.id",
        "geo.country",
        when(is_accepted, coalesce(array_size(KEYS), lit(0))).alias("n_params"),
        param("requestId", INT_SLOT).alias("request_id"),
    ).drop("reason")


def stage_event_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the log and incremental batch by event name and date, and summarize each partition."""
    data = DataFolder(spark, sf_dir)
    path = str(new_folder(spark, "staged-log"))
    stage_log(
        path, data.event_spec, *map(data.as_written, ("event_log", "event_increment"))
    )
    return (
        read_staged_log(spark, path)
        .groupBy("event_name", "event_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull(KEYS)).alias("n_null_lists"),
            total(array_size(KEYS)).alias("n_entries"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
        )
    )
