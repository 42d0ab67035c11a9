"""Storage locations and naming conventions for an event log's tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from eventfold.functions.names import require_safe_name
from eventfold.storage.paths import SharedPath
from eventfold.storage.scratch import new_folder
from eventfold.storage.table import RECORDS, Table


class Warehouse:
    """The databases `raw_data_<namespace>`, `report_<namespace>` and `derived_<namespace>`.

    If `project` is set, the names are prefixed with `<project>__`, so projects can share a
    namespace, a location and a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: object,
        namespace: str,
        project: str | None = None,
    ) -> None:
        require_safe_name(namespace, "namespace")
        if project is not None:
            require_safe_name(project, "project")
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.namespace = namespace
        self.project = project

    @classmethod
    def scratch(cls, spark: SparkSession, project: str | None = None) -> "Warehouse":
        """Return an empty warehouse under the checkpoint directory, for trial runs."""
        return cls(
            spark, new_folder(spark, "warehouse"), f"trial_{uuid4().hex[:12]}", project
        )

    def raw(self, name: str) -> Table:
        """Return an event type's flattened raw table."""
        return Table(self, self._database("raw_data"), name)

    def report(self, name: str) -> Table:
        """Return an event type's daily report table."""
        return Table(self, self._database("report"), name)

    def derived(self, name: str) -> Table:
        """Return any other table derived from the log, such as sessions or profiles."""
        return Table(self, self._database("derived"), name)

    def tables(
        self, kinds: Sequence[str] = ("raw_data", "report", "derived")
    ) -> list[Table]:
        """List all existing tables of the given kinds, regardless of the current configuration."""
        candidates = [
            Table(self, database, name)
            for database in map(self._database, kinds)
            for name in (self.root / database / RECORDS).children()
        ]
        return [table for table in candidates if table.exists()]

    def listing(self, name: str) -> str:
        """Return the output path for a human-readable listing that is not stored as a table."""
        return str(self.root / self._database("lists") / name)

    def _database(self, kind: str) -> str:
        return "__".join(filter(None, [self.project, f"{kind}_{self.namespace}"]))
