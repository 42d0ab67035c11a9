"""Exactly-once writes to plain Parquet tables, which have no transactions.

A load first writes its rows to a staging directory and records a pending manifest. From then on its
outcome is fixed: applying it is idempotent, and the table's next load commits it before starting.
A load that fails before writing its manifest leaves the table unchanged and is simply recomputed.
"""

import json
import logging
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame

from eventfold.functions.frames import literal_rows
from eventfold.storage.paths import SharedPath
from eventfold.storage.table import STAGED, Table

# Each move is a file system call, so large loads move their files in parallel.
FILES_PER_THREAD = 100
MAX_THREADS = 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Change:
    """Rows to append or, if `replacing` is set, to overwrite those partitions with.

    If `shuffle` is false, appended rows are written without repartitioning.
    """

    rows: DataFrame
    replacing: Collection | None = None
    shuffle: bool = True


class Load:
    """A change to one table, identified by a load id. Runs as `stage`, `apply`, then `record`."""

    def __init__(self, table: Table, load_id: str) -> None:
        self.table = table
        self.load_id = load_id
        manifest_name = f"load-{quote(load_id, safe='')}"
        self._pending = table.records / "pending" / manifest_name
        self._finished = table.records / "finished" / manifest_name
        self._own_staging: SharedPath | None = None

    def is_finished(self) -> bool:
        """Return whether this load has been committed."""
        return self._finished.exists()

    def stage(self, change: Change) -> None:
        """Write the change to a staging directory and record a pending manifest."""
        layout = self.table.definition.layout
        df = self.table.conform(change.rows)
        name = f"{STAGED}{uuid4().hex}"
        staging = self.table.records / name
        if change.replacing is None:
            layout.writer(df, change.shuffle).parquet(str(staging))
            files = {
                folder: (staging / folder).children() for folder in staging.children()
            }
            manifest = {"staging": name, "files": files}
        else:
            df.write.parquet(str(staging))
            manifest = {
                "staging": name,
                "replacing": [str(value) for value in change.replacing],
            }
        self._own_staging = staging
        self._pending.write_text(json.dumps(manifest))

    def apply(self) -> None:
        """Publish the staged rows to the table, skipping files moved by an earlier attempt."""
        manifest = json.loads(self._pending.read_text())
        staging = self.table.records / manifest["staging"]
        if "replacing" in manifest:
            reader = self.table.spark.read.schema(self.table.definition.schema)
            self.table.replace_partitions(
                reader.parquet(str(staging)), manifest["replacing"]
            )
            return
        data_dir = self.table.folder
        files = manifest["files"]

        def move_partition(folder: str) -> None:
            source = staging / folder
            target = data_dir / folder
            if not target.exists():
                source.move_to(target)
                return
            for file in set(files[folder]) - set(target.children()):
                (source / file).move_to(target / file)

        n_threads = min(
            1 + sum(map(len, files.values())) // FILES_PER_THREAD, MAX_THREADS
        )
        with ThreadPoolExecutor(n_threads) as pool:
            list(pool.map(move_partition, files))
        self.table.register([folder.partition("=")[2] for folder in files])

    def record(self) -> None:
        """Mark the load as committed, and delete the staging directory if this instance made it."""
        self._pending.move_to(self._finished)
        logger.info("%s: took load %s", self.table, self.load_id)
        if self._own_staging:
            self._own_staging.file_system.delete(self._own_staging.hadoop_path, True)

    def appended_rows(self) -> DataFrame:
        """Read the rows added by a committed append. Valid until their partitions are rewritten."""
        spark = self.table.spark
        data_dir = self.table.folder
        schema = self.table.definition.schema
        added = json.loads(self._finished.read_text())["files"]
        files = [
            str(data_dir / folder / file) for folder in added for file in added[folder]
        ]
        if not files:
            return literal_rows(spark, [], schema)
        return (
            spark.read.schema(schema).option("basePath", str(data_dir)).parquet(*files)
        )

    def rewritten_partitions(self) -> list[str] | None:
        """Return a committed load's partitions, or None for an append whose files all remain."""
        manifest = json.loads(self._finished.read_text())
        data_dir = self.table.folder
        if "replacing" in manifest:
            return manifest["replacing"]
        added = manifest["files"]
        if all(
            set(added[folder]) <= set((data_dir / folder).children())
            for folder in added
        ):
            return None
        return [folder.partition("=")[2] for folder in added]


def load_ids(table: Table, state: str = "finished") -> list[str]:
    """List the ids of the table's loads in the given state, `finished` or `pending`."""
    return [
        unquote(name.removeprefix("load-"))
        for name in (table.records / state).children()
    ]


def commit_pending_load(table: Table) -> None:
    """Commit any load that was interrupted after staging."""
    for load_id in load_ids(table, "pending"):
        load = Load(table, load_id)
        if not load.is_finished():
            logger.warning("%s: finishing the interrupted load %s", table, load.load_id)
            load.apply()
            load.record()


def load_once(
    table: Table, load_id: str | None, build_change: Callable[[], Change]
) -> bool:
    """Apply a change unless `load_id` is already committed; return whether this call computed it.

    `build_change` runs after any pending load is committed, so it can safely read the table. A load
    without an id is always treated as new.
    """
    commit_pending_load(table)
    load = Load(
        table, load_id or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex}"
    )
    if load.is_finished():
        return False
    load.stage(build_change())
    load.apply()
    load.record()
    return True
