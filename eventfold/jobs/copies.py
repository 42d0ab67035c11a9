"""Write deduplicated or user-sampled copies of the log, preserving its nested schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from eventfold.errors import SpecError
from eventfold.jobs.admission import filter_admissible_rows
from eventfold.operators.dedupe import (
    MAYBE_DUPLICATE,
    deduplicate,
    flag_possible_duplicates,
)
from eventfold.operators.events import with_app_id
from eventfold.plans.spec import USER
from eventfold.storage import Table

_SAMPLE_BUCKETS = 1_000_000


def write_deduplicated(table: Table, log: DataFrame) -> None:
    """Write the full first-received row per event identity, with its copy count in `n_copies`.

    Possible duplicates are shuffled once, by identity, and written without repartitioning. All
    other rows are written to their date partition with no shuffle.
    """
    events = flag_possible_duplicates(with_app_id(filter_admissible_rows(table, log)))
    deduped = deduplicate(
        events, ("received_at", "event_date"), may_repeat=col(MAYBE_DUPLICATE)
    )
    table.create(deduped.drop("id", MAYBE_DUPLICATE), shuffle=False)


def is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that samples by user ID hash. A larger fraction selects a superset."""
    if not 0 <= fraction <= 1:
        raise SpecError(f"a sample's share must lie between 0 and 1, not {fraction}")
    bucket = pmod(xxhash64(lit(seed), USER), lit(_SAMPLE_BUCKETS))
    return isnotnull(USER) & (bucket < fraction * _SAMPLE_BUCKETS)


def write_user_sample(
    table: Table, log: DataFrame, fraction: float, seed: int = 0
) -> None:
    """Write all events for a deterministic sample of users, to test a configuration cheaply."""
    table.create(filter_admissible_rows(table, log.filter(is_sampled(fraction, seed))))
