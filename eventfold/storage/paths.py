"""Path utilities for any file system that Spark can write to."""

from collections.abc import Iterable
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventfold.functions.frames import literal_rows


class SharedPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: object) -> None:
        self.spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(str(uri))
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self.file_system.makeQualified(path).toString().rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, child: str) -> "SharedPath":
        return self._at(f"{self.uri}/{child}")

    @property
    def parent(self) -> "SharedPath":
        """The parent directory."""
        return self._at(self.uri.rpartition("/")[0])

    @property
    def hadoop_path(self) -> JavaObject:
        """The path as a Hadoop `Path` object."""
        return self._path_type(self.uri)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """List the entry names that Spark does not treat as hidden; empty if the path is absent."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per file.
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        array_seq = getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
        paths = file_util.stat2Paths(self.file_system.listStatus(self.hadoop_path))
        listing = array_seq.unsafeWrapArray(paths).mkString("\0")
        names = (uri.rpartition("/")[2] for uri in listing.split("\0") if uri)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f"_draft-{uuid4().hex}"
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename a file or directory, creating the target's parent if needed. Never overwrites."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def _at(self, uri: str) -> "SharedPath":
        path = copy(self)
        path.uri = uri
        return path


def read_existing(
    spark: SparkSession, paths: Iterable[SharedPath], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet from the paths that exist; Spark creates no directory for an empty partition."""
    existing_paths = sorted(str(path) for path in paths if path.exists())
    if not existing_paths:
        return literal_rows(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(*existing_paths)
