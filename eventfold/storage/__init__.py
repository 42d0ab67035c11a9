"""Partitioned Parquet tables and the shared scratch directory for intermediate results."""

from eventfold.storage.layout import Layout
from eventfold.storage.loads import Change, Load, load_once
from eventfold.storage.scratch import materialize, new_folder, temporary_folder
from eventfold.storage.table import Table
from eventfold.storage.warehouse import Warehouse

__all__ = [
    "Change",
    "Layout",
    "Load",
    "Table",
    "Warehouse",
    "load_once",
    "materialize",
    "new_folder",
    "temporary_folder",
]
