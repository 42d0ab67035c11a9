"""Register tables in the Spark session catalog so they can be queried with SQL."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from eventfold.errors import TableExists
from eventfold.functions.names import quoted
from eventfold.storage.paths import SharedPath

_COMMENT = "Maintained by eventfold in "


class CatalogEntry:
    """An external table's catalog entry. Creating or dropping it never modifies data files."""

    def __init__(self, root: SharedPath, database: str, name: str) -> None:
        self.spark = root.spark
        self.home = root
        self.database = quoted(database)
        self.name = f"{self.database}.{quoted(name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the session catalog."""
        return self.spark.catalog.tableExists(self.name)

    def point_to(
        self, location: SharedPath, version: int, schema: StructType, partition_col: str
    ) -> bool:
        """Register this table definition and return whether the entry was created or replaced.

        Raises `TableExists` if the name belongs to a table not maintained under `self.home`.
        """
        expected_comment = f"{_COMMENT}{location}, version {version}"
        if self.exists():
            comment = self.spark.catalog.getTable(self.name).description or ""
            if comment == expected_comment:
                return False
            if not comment.startswith(f"{_COMMENT}{self.home}/"):
                raise TableExists(
                    f"the catalog's table {self.name} is not the one in {self.home}"
                )
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_string_literal(self.home)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({quoted(partition_col)}) LOCATION {_string_literal(location)} "
            f"COMMENT {_string_literal(expected_comment)}"
        )
        return True

    def add_partitions(self, partition_col: str, values: Sequence[str]) -> None:
        """Register the given partitions, which also refreshes the file listing for SQL readers."""
        if values:
            clauses = " ".join(
                _partition_clause(partition_col, value) for value in values
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def empty_partition(
        self, schema: StructType, partition_col: str, value: object
    ) -> None:
        """Truncate and drop one partition, which dynamic partition overwrite cannot do."""
        clause = _partition_clause(partition_col, value)
        nulls = ", ".join(["NULL"] * (len(schema) - 1))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clause}")


def _partition_clause(partition_col: str, value: object) -> str:
    return f"PARTITION ({quoted(partition_col)} = {_string_literal(value)})"


def _string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
