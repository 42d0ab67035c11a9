"""Permanently erase user data from a warehouse."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_replace

from eventfold.functions.frames import distinct_values
from eventfold.jobs.admission import (
    DIGEST,
    filter_by_user_digests,
    erased_users,
    user_digest,
)
from eventfold.jobs.maintenance import remove_rows
from eventfold.jobs.reports import refresh_reports
from eventfold.jobs.running_report import RunningReport
from eventfold.operators.events import filter_events
from eventfold.plans import ReportPlan
from eventfold.plans.spec import USER
from eventfold.session import map_concurrently
from eventfold.storage import (
    Change,
    Layout,
    Table,
    Warehouse,
    load_once,
    materialize,
    temporary_folder,
)
from eventfold.storage.paths import SharedPath


def erasure_requests(log: DataFrame, event_name: str = "erase_request") -> DataFrame:
    """Return the distinct users who have requested erasure."""
    return filter_events(log, event_name).select(USER).dropna().distinct()


def erase(
    warehouse: Warehouse, log: DataFrame, plans: Sequence[ReportPlan], users: DataFrame
) -> None:
    """Erase the given users from all tables, leftover folders and planned reports.

    The users are recorded as erased first, so later jobs neither store nor count them even though
    they remain in the log. Only affected partitions are rewritten. The job is idempotent, and
    rerunning it completes an interrupted erasure.
    """
    spark = warehouse.spark
    with temporary_folder(spark, "erasure") as folder:
        digests = materialize(
            users.select(user_digest().alias(DIGEST)).dropna().distinct(), folder
        )
        _record_erased_users(erased_users(warehouse), digests)
        user_tables = [
            table
            for table in warehouse.tables()
            if USER in table.definition.schema.names
        ]
        map_concurrently(
            spark, partial(_erase_from_table, digests=digests), user_tables
        )

        events = filter_events(log, *[plan.event_name for plan in plans]).select(
            USER, "event_date"
        )
        days = distinct_values(
            filter_by_user_digests(events, digests, "left_semi"), "event_date"
        )
        running_plans = [
            plan for plan in plans if RunningReport(warehouse, plan).exists()
        ]
        map_concurrently(
            spark,
            lambda plan: RunningReport(warehouse, plan).recount(days),
            running_plans,
        )
        refresh_reports(
            warehouse, log, [plan for plan in plans if plan not in running_plans], days
        )


def _record_erased_users(erased_table: Table, digests: DataFrame) -> None:
    entries = digests.withColumn("erased_on", lit(datetime.now(timezone.utc).date()))
    erased_table.declare(entries.schema, Layout("erased_on"))
    load_once(
        erased_table,
        None,
        lambda: Change(entries.join(erased_table.read(), DIGEST, "left_anti")),
    )


def _erase_from_table(table: Table, digests: DataFrame) -> None:
    remove_rows(
        table,
        doomed=lambda df: filter_by_user_digests(df, digests, "left_semi"),
        spared=lambda df: filter_by_user_digests(df, digests, "left_anti"),
    )
    for folder in table.leftovers():
        _erase_from_leftover(folder, digests)


def _erase_from_leftover(folder: SharedPath, digests: DataFrame) -> None:
    """Delete the users' rows from a leftover folder, rewriting only the affected directories."""
    spark = folder.spark
    try:
        df = spark.read.parquet(str(folder))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if USER not in df.columns:
        return
    user_paths = df.select(
        USER, regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("part")
    )
    for path in map(
        unquote,
        distinct_values(
            filter_by_user_digests(user_paths, digests, "left_semi"), "part"
        ),
    ):
        with temporary_folder(spark, "spared") as staging_folder:
            retained_df = filter_by_user_digests(
                spark.read.parquet(path), digests, "left_anti"
            )
            materialize(retained_df, staging_folder).write.parquet(
                path, mode="overwrite"
            )
