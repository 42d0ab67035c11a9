"""Flatten an event type, quarantining invalid events instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventfold.jobs.admission import filter_admissible_rows
from eventfold.jobs.raw import check_new_raw_tables, store_raw_table
from eventfold.operators.flatten import flatten, with_status
from eventfold.operators.lookups import OK
from eventfold.plans import TablePlan
from eventfold.session import run_concurrently
from eventfold.storage import Table, Warehouse, materialize, temporary_folder


def create_with_quarantine(
    warehouse: Warehouse, log: DataFrame, plan: TablePlan
) -> Table:
    """Create the flat table from valid events, and return a quarantine table of invalid ones.

    Quarantined events stay nested and unchanged, with the failure reason in a `status` column.
    """
    quarantine = warehouse.derived(f"{plan.table_name}_quarantine")
    check_new_raw_tables(warehouse, [plan])
    quarantine.require_absent()
    is_valid = col("status") == OK
    with temporary_folder(warehouse.spark, "sorted-out") as folder:
        events = materialize(with_status(log, plan), folder)
        run_concurrently(
            warehouse.spark,
            lambda: store_raw_table(
                warehouse, flatten(events.filter(is_valid), plan), plan
            ),
            lambda: quarantine.create(
                filter_admissible_rows(quarantine, events.filter(~is_valid))
            ),
        )
    return quarantine
