"""Input data for the built-in queries: a directory of named Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventfold.plans import ReportPlan, Spec, TablePlan, plan_raw_tables, plan_reports
from eventfold.sources.log import read_log
from eventfold.sources.rules import with_event_rules, with_key_rules

_SCHEMAS = {
    "event_export": "line_id BIGINT, file_name STRING, line_text STRING",
    "param_catalog": "line_no BIGINT, event_name STRING, param_key STRING, value_type STRING",
    "key_rules": """param_key STRING, list_rank BIGINT, is_allowed BOOLEAN, is_ignored BOOLEAN,
        pin_slot STRING, cast_type STRING, report_dropped BOOLEAN""",
    "event_rules": """event_name STRING, raw_excluded BOOLEAN, has_report BOOLEAN,
        dropped_keys ARRAY<STRING>, report_measures ARRAY<STRUCT<source_column: STRING,
        output_name: STRING, agg_func: STRING, is_distinct: BOOLEAN, cast_type: STRING>>""",
}


class DataFolder:
    """Lazy access to an event log, its next incremental batch, its catalog and its rule tables."""

    def __init__(self, spark: SparkSession, path: str, version: str = "") -> None:
        self._version = version
        self.spark = spark
        self.path = path
        self.log_path = self._path_of("event_log")
        self.delivery_path = self._path_of("event_increment")

    @property
    def log(self) -> DataFrame:
        """The historical event log."""
        return read_log(self.spark, self.log_path)

    @property
    def delivery(self) -> DataFrame:
        """The next incremental batch of events."""
        return read_log(self.spark, self.delivery_path)

    @property
    def grown_log(self) -> DataFrame:
        """The union of the event log and the incremental batch."""
        return self.log.unionByName(self.delivery)

    @property
    def export(self) -> DataFrame:
        """The raw lines of the JSON export files."""
        return self._declared("event_export")

    @property
    def catalog(self) -> DataFrame:
        """The manually maintained parameter catalog."""
        return self._declared("param_catalog")

    @cached_property
    def key_spec(self) -> Spec:
        """The spec built from the key rules only."""
        return with_key_rules(Spec(), self._declared("key_rules"))

    @cached_property
    def event_spec(self) -> Spec:
        """The spec built from the event rules only."""
        return with_event_rules(Spec(), self._declared("event_rules"))

    @cached_property
    def spec(self) -> Spec:
        """The spec built from both the key rules and the event rules."""
        return with_event_rules(self.key_spec, self._declared("event_rules"))

    @cached_property
    def raw_plans(self) -> list[TablePlan]:
        """The flat table plans derived from the catalog and spec."""
        return plan_raw_tables(self.catalog, self.spec)

    @cached_property
    def report_plans(self) -> list[ReportPlan]:
        """The report plans derived from the catalog and spec."""
        return plan_reports(self.catalog, self.spec)

    @cached_property
    def next_version(self) -> "DataFolder":
        """The same event data with the next version of the catalog and rules."""
        return DataFolder(self.spark, self.path, "_next")

    def as_written(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that validate it."""
        return self.spark.read.parquet(self._path_of(name))

    def _declared(self, name: str) -> DataFrame:
        version = "" if name == "event_export" else self._version
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            self._path_of(name + version)
        )

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
