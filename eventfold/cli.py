"""Create and maintain flat event tables and daily reports from a nested app-event log."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from eventfold.errors import SchemaMismatch, SpecError, TableExists, TableMissing
from eventfold.jobs import (
    daily,
    erasure,
    maintenance,
    migration,
    raw,
    reports,
    retention,
)
from eventfold.plans import ReportPlan, Spec, TablePlan, plan_raw_tables, plan_reports
from eventfold.registry import describe_query, discover_queries
from eventfold.session import map_concurrently
from eventfold.sources.catalog import (
    CATALOG_COLUMNS,
    discover_catalog,
    find_unknown_keys,
    read_catalog,
    with_new_keys,
    write_catalog,
    write_sorted_csv,
)
from eventfold.sources.export import ingest_lines, read_lines
from eventfold.sources.log import open_log
from eventfold.sources.rules import read_spec
from eventfold.storage import Warehouse
from eventfold.streaming.batches import read_log_stream
from eventfold.streaming.catalog import backfill_history, follow_catalog

logger = logging.getLogger(__name__)

_OPTIONS = {
    "catalog": {"required": True, "help": "CSV file of event types, keys and slots"},
    "config": {"required": True, "help": "JSON file with the configuration"},
    "location": {"required": True, "help": "folder that holds the tables"},
    "namespace": {
        "required": True,
        "help": "as in raw_data_<namespace> and report_<namespace>",
    },
    "project": {
        "help": "keeps the databases apart as <project>__raw_data_<namespace> and so on"
    },
    "log": {"required": True, "help": "the event log: a Parquet path, or table:<name>"},
    "delivery": {
        "required": True,
        "help": "newly arrived events: a Parquet path, or table:<name>",
    },
    "keep-days": {
        "required": True,
        "type": int,
        "help": "length of the retention period",
    },
    "from-date": {"required": True, "type": date.fromisoformat, "help": "its last day"},
    "export": {"required": True, "help": "files with one JSON event per line"},
    "table": {"required": True, "help": "name of the new table in derived_<namespace>"},
    "out": {"required": True, "help": "new folder for the output"},
    "name": {"required": True, "help": "one of the queries in docs/queries.md"},
    "data": {
        "required": True,
        "help": "folder with the log, delivery, catalog and rule tables",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "load-id": {
        "help": "name of the delivery; a restart under this name inserts nothing twice"
    },
    "dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "event dates as YYYY-MM-DD",
    },
    "every": {
        "help": "time between batches, such as '5 minutes'; else stop when caught up"
    },
}
_LOCATION_OPTIONS = ("location", "namespace", "project")
_WAREHOUSE_OPTIONS = ("catalog", "config", *_LOCATION_OPTIONS)


class Commands:
    """CLI handlers, with one method per command. Inputs are loaded lazily."""

    OPTIONS = {
        "ingest": ("export", *_LOCATION_OPTIONS, "table"),
        "discover": ("log", "out"),
        "extend": ("catalog", "delivery", "out"),
        "audit": ("catalog", "config", "out"),
        "create": (*_WAREHOUSE_OPTIONS, "log"),
        "migrate": (*_WAREHOUSE_OPTIONS, "log"),
        "merge": (*_WAREHOUSE_OPTIONS, "delivery", "load-id", "dates"),
        "refresh": (*_WAREHOUSE_OPTIONS, "log", "dates"),
        "run": (*_WAREHOUSE_OPTIONS, "log", "delivery", "dates"),
        "catch_up": (*_WAREHOUSE_OPTIONS, "log", "delivery"),
        "recluster": (*_WAREHOUSE_OPTIONS, "dates"),
        "expire": (*_LOCATION_OPTIONS, "keep-days", "from-date"),
        "erase": (*_WAREHOUSE_OPTIONS, "log"),
        "stream": (*_WAREHOUSE_OPTIONS, "log", "checkpoint", "every"),
        "query": ("name", "data", "out"),
    }

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def ingest(self) -> None:
        """Load a JSON Lines export into a nested log table and record the rejected lines."""
        lines = read_lines(self.spark, self.args.export)
        table_name = self.args.table
        rejected_table = self._warehouse.listing(f"{table_name}_rejected")
        ingest_lines(lines, self._warehouse.derived(table_name), rejected_table)

    def discover(self) -> None:
        """Infer the parameter catalog from the log and write it out."""
        write_catalog(discover_catalog(self._events(self.args.log)), self.args.out)

    def extend(self) -> None:
        """Write the catalog with an entry added for each new key in a delivery."""
        extended_catalog = with_new_keys(
            self._catalog, self._events(self.args.delivery)
        )
        write_catalog(
            extended_catalog, self.args.out, order=("line_no", *CATALOG_COLUMNS)
        )

    def audit(self) -> None:
        """Write the catalog keys that are neither allowed nor ignored."""
        write_sorted_csv(find_unknown_keys(self._catalog, self._spec), self.args.out)

    def create(self) -> None:
        """Create all flat tables and reports."""
        log = self._events(self.args.log)
        daily.create_all(self._warehouse, log, self._raw_plans, self._report_plans)

    def migrate(self) -> None:
        """Create new tables and reports, and rebuild those whose plan has changed."""
        log = self._events(self.args.log)
        actions = migration.migrate(
            self._warehouse, log, self._raw_plans, self._report_plans
        )
        for (kind, name), action in sorted(actions.items()):
            logger.info("%s %s: %s", kind, name, action)

    def merge(self) -> None:
        """Merge newly delivered events into flat tables, matching only within --dates if given."""
        delivery = self._events(self.args.delivery)
        args = self.args
        raw.merge_raw_tables(
            self._warehouse,
            delivery,
            self._raw_plans,
            self._spec.match,
            args.load_id,
            args.dates,
        )

    def refresh(self) -> None:
        """Recompute every report for the given --dates."""
        if not self.args.dates:
            raise SpecError("name the days to refresh with --dates")
        log = self._events(self.args.log)
        reports.refresh_reports(
            self._warehouse, log, self._report_plans, self.args.dates
        )

    def run(self) -> None:
        """Create all tables and reports, merge a delivery, refresh reports and audit the keys."""
        log = self._events(self.args.log)
        delivery = self._events(self.args.delivery)
        daily.run_all(
            self._warehouse,
            log,
            delivery,
            self.args.catalog,
            self._spec,
            self.args.dates,
        )

    def catch_up(self) -> None:
        """Load a backlog of events not yet in the log, one arrival date at a time."""
        log = self._events(self.args.log)
        backlog = self._events(self.args.delivery)
        daily.catch_up(
            self._warehouse,
            log,
            backlog,
            self._raw_plans,
            self._report_plans,
            self._spec.match,
        )

    def recluster(self) -> None:
        """Recluster flat table partitions with overlapping files, limited to --dates if given."""
        tables = [self._warehouse.raw(plan.event_name) for plan in self._raw_plans]
        map_concurrently(
            self.spark,
            partial(maintenance.recluster, partitions=self.args.dates),
            tables,
        )

    def expire(self) -> None:
        """Drop flat table partitions older than the retention period and prevent reloading them."""
        tables = self._warehouse.tables(["raw_data"])
        retention.expire_days(tables, self.args.keep_days, self.args.from_date)

    def erase(self) -> None:
        """Delete users with an erasure request in the log from all tables and reports."""
        log = self._events(self.args.log)
        erasure.erase(
            self._warehouse, log, self._report_plans, erasure.erasure_requests(log)
        )

    def stream(self) -> None:
        """Stream new files into the flat tables, picking up catalog and config changes."""
        events = read_log_stream(self.spark, self.args.log)
        writer = follow_catalog(events, self._warehouse, lambda: self._raw_plans)
        trigger = (
            {"processingTime": self.args.every}
            if self.args.every
            else {"availableNow": True}
        )
        writer.trigger(**trigger).start(
            checkpointLocation=self.args.checkpoint
        ).awaitTermination()
        backfill_history(self._warehouse, self._raw_plans)

    def query(self) -> None:
        """Run a built-in audit, analysis or model, and write its result as Parquet."""
        queries = discover_queries()
        if self.args.name not in queries:
            choices = "".join(
                f"\n  {name}: {describe_query(query)}"
                for name, query in queries.items()
            )
            raise SpecError(
                f"there is no query {self.args.name!r}; choose from:{choices}"
            )
        queries[self.args.name](self.spark, self.args.data).write.parquet(self.args.out)

    def _events(self, path: str) -> DataFrame:
        return open_log(self.spark, path)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.location, self.args.namespace, self.args.project
        )

    @property
    def _catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.args.catalog, empty_keys=True)

    @property
    def _spec(self) -> Spec:
        return read_spec(self.spark, self.args.config)

    @property
    def _raw_plans(self) -> list[TablePlan]:
        return plan_raw_tables(self._catalog, self._spec)

    @property
    def _report_plans(self) -> list[ReportPlan]:
        return plan_reports(self._catalog, self._spec)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the Spark session configured by `spark-submit`, or on a local session."""
    parser = argparse.ArgumentParser(prog="eventfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, options in Commands.OPTIONS.items():
        method = getattr(Commands, name)
        subparser = subparsers.add_parser(name.replace("_", "-"), help=method.__doc__)
        subparser.set_defaults(method=method)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventfold").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("eventfold").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        args.method(Commands(spark, args))
    except (
        AnalysisException,
        SchemaMismatch,
        SpecError,
        TableExists,
        TableMissing,
    ) as error:
        parser.exit(1, f"eventfold: {error}\n")
