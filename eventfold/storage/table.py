"""A partitioned Parquet table, registered in the session catalog for SQL access."""

import json
import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from typing import TYPE_CHECKING
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventfold.errors import SchemaMismatch, TableExists, TableMissing
from eventfold.functions.frames import require_same_columns
from eventfold.functions.names import column, quoted, require_safe_name
from eventfold.storage.catalog_entry import CatalogEntry
from eventfold.storage.layout import Layout
from eventfold.storage.paths import SharedPath, read_existing

if TYPE_CHECKING:
    from eventfold.storage.warehouse import Warehouse

# Per-database metadata directory that holds table definitions and load manifests.
RECORDS = "_records"
STAGED = "staged-"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Definition:
    """A table's schema and layout, which Parquet files cannot supply, especially if there are none.

    `recipe` describes how the rows are computed, in any format the job can compare with its plan.
    """

    data_folder: str
    schema: StructType
    layout: Layout
    recipe: str = ""

    def to_json(self) -> str:
        """Serialize the definition to JSON."""
        return json.dumps(
            {
                "data_folder": self.data_folder,
                "schema": self.schema.jsonValue(),
                "partition": self.layout.partition,
                "cluster": list(self.layout.cluster),
                "recipe": self.recipe,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Definition":
        """Deserialize a definition from JSON."""
        stored = json.loads(text)
        layout = Layout(stored["partition"], tuple(stored["cluster"]))
        schema = StructType.fromJson(stored["schema"])
        return cls(stored["data_folder"], schema, layout, stored.get("recipe", ""))


class Table:
    """The warehouse table `database.name`. Concurrent writers are not supported.

    The definition is stored alongside the data, so a new session needs no metastore. Stored rows
    are only ever removed when Spark overwrites partitions specified by the caller.
    """

    def __init__(self, warehouse: "Warehouse", database: str, name: str) -> None:
        require_safe_name(database, "database name")
        require_safe_name(name, "table name")
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.database = database
        self.name = name
        self._home = warehouse.root / database
        self.records = self._home / RECORDS / name
        self._entry = CatalogEntry(self._home, database, name)
        self._definitions: list[Definition] = []

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def definition(self) -> Definition:
        """The latest stored definition."""
        if not self.exists():
            raise TableMissing(f"table {self} has not been created")
        return self._definitions[-1]

    @property
    def folder(self) -> SharedPath:
        """The data directory that contains the partitions."""
        return self._home / self.definition.data_folder

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        self._read_new_definitions()
        return bool(self._definitions)

    def partitions(self) -> list[str]:
        """List the stored partition values as strings."""
        return [name.partition("=")[2] for name in self.folder.children()]

    def leftovers(self) -> list[SharedPath]:
        """List the directories left behind by this table's earlier builds and interrupted loads."""

        def list_generated_dirs(parent: SharedPath, prefix: str) -> set[str]:
            return {
                n for n in parent.children() if re.fullmatch(prefix + "[0-9a-f]{32}", n)
            }

        current = self.definition.data_folder
        builds = {definition.data_folder for definition in self._definitions}
        builds |= list_generated_dirs(self._home, f"{self.name}-")
        staged = [
            self.records / name
            for name in sorted(list_generated_dirs(self.records, STAGED))
        ]
        stale = [self._home / name for name in sorted(builds - {current})]
        return [folder for folder in stale + staged if folder.exists()]

    def require_absent(self) -> None:
        """Raise `TableExists` if the table exists in storage or in the catalog."""
        if self.exists() or self._entry.exists():
            raise TableExists(f"table {self} exists already")

    def create(
        self,
        df: DataFrame,
        layout: Layout = Layout(),
        recipe: str = "",
        shuffle: bool = True,
    ) -> None:
        """Create a table from `df`. It becomes visible only after all rows are written."""
        self.require_absent()
        self.rebuild(df, layout, recipe, shuffle)

    def declare(
        self, schema: StructType, layout: Layout = Layout(), recipe: str = ""
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.require_absent()
            layout.require_columns(schema.names, f"table {self}")
            self._switch_to(Definition(self._unused_folder(), schema, layout, recipe))

    def redefine(self, schema: StructType, layout: Layout) -> None:
        """Change the table's schema as a metadata-only operation.

        Existing rows read as null in new columns. If a column name ever had a different type or
        source, those rows cannot be read correctly, so the table restarts in an empty directory.
        """
        layout.require_columns(schema.names, f"table {self}")
        folder = self.definition.data_folder
        new_fields = {f.name.lower(): (f.dataType, f.metadata) for f in schema}
        old_fields = [
            f for d in self._definitions if d.data_folder == folder for f in d.schema
        ]
        pairs = [
            (new_fields.get(f.name.lower()), (f.dataType, f.metadata))
            for f in old_fields
        ]
        if any(new not in (None, old) for new, old in pairs):
            folder = self._unused_folder()
        self._switch_to(Definition(folder, schema, layout))

    def rebuild(
        self,
        df: DataFrame,
        layout: Layout = Layout(),
        recipe: str = "",
        shuffle: bool = True,
    ) -> None:
        """Create the table or replace its data and schema. A failure leaves it unchanged.

        Data is written to a new directory. The old one is kept for active readers and rollback.
        """
        layout.require_columns(df.columns, f"table {self}")
        definition = Definition(self._unused_folder(), df.schema, layout, recipe)
        folder = self._home / definition.data_folder
        layout.writer(df, shuffle).parquet(str(folder), mode="errorifexists")
        self._switch_to(definition)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table's current files, optionally limiting the listing to `partitions`."""
        definition = self.definition
        folder = self._home / definition.data_folder
        if partitions is None:
            paths = [folder]
        else:
            paths = [
                folder / f"{definition.layout.partition}={value}"
                for value in set(partitions)
            ]
        df = read_existing(self.spark, paths, definition.schema, basePath=str(folder))
        return df.selectExpr(*map(quoted, definition.schema.names))

    def require_fit(self, incoming_schema: StructType) -> None:
        """Raise an error describing any mismatch in column names, types or comments.

        A comment records the column's source, so a different comment implies different semantics.
        """
        table_schema = self.definition.schema
        require_same_columns(incoming_schema, table_schema, f"table {self}")
        for name in table_schema.names:
            old, new = (
                s[name].metadata.get("comment") for s in (table_schema, incoming_schema)
            )
            if old and new and old != new:
                raise SchemaMismatch(
                    f"rows do not fit table {self}: {name} is {new}, was {old}"
                )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the table schema and return it in the table's column order."""
        self.require_fit(df.schema)
        names = self.definition.schema.names
        return df if df.columns == names else df.selectExpr(*map(quoted, names))

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite only the given partitions from `df`, dropping any that receive no rows.

        Spark commits partitions after all tasks have succeeded, so a failure keeps the old rows.
        """
        definition = self.definition
        layout = definition.layout
        folder = self._home / definition.data_folder
        partition_dirs = {
            value: folder / f"{layout.partition}={value}" for value in partitions
        }
        old_files = {value: path.children() for value, path in partition_dirs.items()}
        filtered_df = self.conform(df).filter(
            column(layout.partition).isin(list(partition_dirs))
        )
        layout.writer(filtered_df).option("partitionOverwriteMode", "dynamic").parquet(
            str(folder), mode="overwrite"
        )
        self.register(
            [str(value) for value, path in partition_dirs.items() if path.exists()]
        )
        for value, files in old_files.items():
            if files and files == partition_dirs[value].children():
                self._entry.empty_partition(definition.schema, layout.partition, value)
        logger.info("%s: replaced %d partitions", self, len(partition_dirs))

    def register(self, changed: Collection[str] | None = None) -> None:
        """Register the table in the session catalog, or add only `changed` partitions if listed."""
        definition = self.definition
        version = len(self._definitions)
        folder = self._home / definition.data_folder
        partition = definition.layout.partition
        is_new = self._entry.point_to(folder, version, definition.schema, partition)
        values = self.partitions() if is_new or changed is None else list(changed)
        self._entry.add_partitions(partition, values)

    def _read_new_definitions(self) -> SharedPath:
        """Load any new definition versions and return the path for the next version."""
        while (
            file := self.records / f"definition-{len(self._definitions) + 1}.json"
        ).exists():
            self._definitions.append(Definition.from_json(file.read_text()))
        return file

    def _unused_folder(self) -> str:
        return (
            f"{self.name}-{uuid4().hex}"
            if (self._home / self.name).exists()
            else self.name
        )

    def _switch_to(self, definition: Definition) -> None:
        self._read_new_definitions().write_text(definition.to_json())
        self.register()
        logger.info("%s: now in %s", self, self._home / definition.data_folder)
