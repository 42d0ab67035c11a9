"""Backfill columns with the first non-null value per user and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from eventfold.functions.aggregates import sortable_struct
from eventfold.functions.frames import union_by_name
from eventfold.functions.names import column
from eventfold.operators.salts import SALT, Salts
from eventfold.plans.spec import USER_DAY


def backfill(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str] = USER_DAY,
    order: Sequence[str] = ("event_timestamp",),
) -> DataFrame:
    """Overwrite each column with its group's earliest non-null value, taking the smallest on ties.

    Null keys and shared IDs can cause heavy skew, so the window runs over salted partitions sized
    from row counts. The first values of each salted group are pre-aggregated and replicated to
    each of its partitions as one extra row.
    """
    fill_cols = [name for name in columns if name not in within]
    if not fill_cols:
        return df
    sortable_df = df.withColumns(
        {c: sortable_struct(column(c), *map(column, order)) for c in fill_cols}
    )
    return propagate_first_values(sortable_df, fill_cols, within, Salts(df, within))


def propagate_first_values(
    df: DataFrame,
    columns: Sequence[str],
    within: Sequence[str],
    salts: Salts | None = None,
) -> DataFrame:
    """Replace each `sortable_struct` column with the value of its group's minimum struct."""
    group_cols = [column(name) for name in within]
    window_input, window = df.withColumn("_is_row", lit(True)), Window.partitionBy(
        *group_cols
    )
    if columns and salts and salts.are_needed:
        min_exprs = [F.min(column(name)).alias(name) for name in columns]
        first_values = salts.heavy(df).groupBy(*group_cols).agg(*min_exprs)
        window_input = union_by_name(
            [salts.spread(window_input), salts.repeat(first_values)]
        )
        window = Window.partitionBy(*group_cols, SALT)
    filled = window_input.withColumns(
        {c: F.min(column(c)).over(window)["value"] for c in columns}
    )
    return filled.filter("_is_row").select(*map(column, df.columns))
