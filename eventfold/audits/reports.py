"""Report audits: restatements, reconciliation against raw tables, and backfill impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from eventfold.functions.aggregates import total
from eventfold.functions.frames import distinct_values, union_by_name
from eventfold.functions.names import column
from eventfold.functions.params import INT_SLOT, param
from eventfold.jobs.inventory import day_profile, report_day_totals
from eventfold.operators.events import filter_by_dates, with_app_id
from eventfold.operators.flatten import validate_events
from eventfold.operators.report import build_report_from_log
from eventfold.plans import ReportPlan
from eventfold.plans.spec import USER_DAY
from eventfold.storage import Warehouse


def restatements(log: DataFrame, delivery: DataFrame, plan: ReportPlan) -> DataFrame:
    """Return the report rows a delivery adds, changes or removes, with `old` and `new` measures.

    Only dates present in the delivery are recomputed. Events on other dates are only validated.
    """
    affected_dates = distinct_values(delivery, "event_date")
    validate_events(log.filter(~col("event_date").isin(affected_dates)), plan.table)
    affected_df = filter_by_dates(log, affected_dates)
    dimensions, measures = (
        list(map(column, n)) for n in (plan.dimensions, plan.measure_names)
    )
    report_versions = [
        build_report_from_log(events, plan).select(
            *dimensions, struct(*measures).alias(version)
        )
        for version, events in (
            ("old", affected_df),
            ("new", affected_df.unionByName(delivery)),
        )
    ]
    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        union_by_name(report_versions)
        .groupBy(*dimensions)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*dimensions, kind.alias("change_kind"), "old", "new")
    )


def reconcile(warehouse: Warehouse, plans: Sequence[ReportPlan]) -> DataFrame:
    """Compare raw table row counts with report event counts per event type and day.

    Merges skip re-sent events but reports count them; the difference appears as `surplus`.
    """
    raw_counts = day_profile(warehouse, [plan.table for plan in plans])
    return (
        union_by_name([raw_counts, report_day_totals(warehouse, plans)])
        .groupBy("event_name", "event_date")
        .agg(
            total("n_rows").alias("raw_rows"),
            total("n_user_rows").alias("raw_user_rows"),
            total("report_times").alias("report_times"),
        )
        .withColumn("surplus", col("report_times") - col("raw_user_rows"))
    )


def backfill_effect(log: DataFrame) -> DataFrame:
    """Count values the backfill keeps, overwrites or fills, per event type, day and attribute.

    Counting each value per user-day and finding the earliest avoids a join back to the events.
    """

    def attribute_struct(name: str, text: Column, number: Column) -> Column:
        return struct(
            lit(name).alias("attribute"), text.alias("text"), number.alias("number")
        )

    attributes = array(
        attribute_struct("country", col("geo.country"), lit(None).cast("long")),
        attribute_struct(
            "group_id", lit(None).cast("string"), param("group_id", INT_SLOT)
        ),
    )
    group_keys = [*USER_DAY, "event_name"]
    is_set = isnotnull("text") | isnotnull("number")
    user_day_counts = (
        with_app_id(log)
        .select(*group_keys, "event_timestamp", inline(attributes))
        .groupBy(*group_keys, "attribute", "text", "number")
        .agg(count("*").alias("n"), F.min("event_timestamp").alias("since"))
        .groupBy(*group_keys, "attribute")
        .agg(
            F.min(when(is_set, struct("since", "text", "number", "n")))["n"].alias(
                "n_first"
            ),
            F.sum(when(is_set, col("n"))).alias("n_set"),
            F.sum(when(~is_set, col("n"))).alias("n_null"),
        )
    )
    has_fill_value = isnotnull("n_first")
    return user_day_counts.groupBy("event_name", "event_date", "attribute").agg(
        (total("n_set") + total("n_null")).alias("n_rows"),
        total("n_first").alias("n_kept"),
        (total("n_set") - total("n_first")).alias("n_overwritten"),
        total(when(has_fill_value, col("n_null"))).alias("n_filled"),
        total(when(~has_fill_value, col("n_null"))).alias("n_still_null"),
    )
