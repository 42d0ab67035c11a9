"""End-to-end runs of each batch job that load a data folder into a scratch warehouse and query it."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    input_file_name,
    isnotnull,
    lit,
    struct,
    when,
)

from eventfold.errors import SchemaMismatch
from eventfold.functions.aggregates import total
from eventfold.functions.frames import distinct_values, literal_rows, union_by_name
from eventfold.functions.names import column
from eventfold.functions.params import INT_SLOT, STRING_SLOT
from eventfold.jobs.copies import is_sampled, write_deduplicated, write_user_sample
from eventfold.jobs.daily import catch_up, create_all, fan_out, run_all
from eventfold.jobs.erasure import erase, erasure_requests
from eventfold.jobs.inventory import (
    union_planned_tables,
    column_profile,
    day_profile,
    report_cells,
    report_day_totals,
)
from eventfold.jobs.maintenance import file_overlaps, recluster
from eventfold.jobs.migration import migrate
from eventfold.jobs.profiles import create_profiles, read_profiles, update_profiles
from eventfold.jobs.quarantine import create_with_quarantine
from eventfold.jobs.raw import (
    append_raw_tables,
    create_raw_tables,
    merge_raw_tables,
    rebuild_raw_tables,
)
from eventfold.jobs.reports import create_reports, refresh_reports
from eventfold.jobs.retention import expire_days
from eventfold.operators.dedupe import has_identity
from eventfold.operators.events import filter_events, with_app_id
from eventfold.operators.flatten import flatten
from eventfold.operators.lookups import OK
from eventfold.operators.matching import find_new_rows
from eventfold.plans import (
    Match,
    Measure,
    Param,
    ReportPlan,
    TablePlan,
    TableShape,
    plan_raw_tables,
    presets,
)
from eventfold.plans.spec import EVENT_TIME, IDENTITY, INSTALLATION, USER
from eventfold.session import run_concurrently
from eventfold.sources.catalog import (
    discover_catalog,
    find_unknown_keys,
    write_catalog,
    write_sorted_csv,
)
from eventfold.sources.folder import DataFolder
from eventfold.sources.log import open_log
from eventfold.storage import Change, Load, Warehouse, materialize, temporary_folder

TABLE_DAY = ["event_name", "event_date"]


def run_all_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every job from a catalog file, and list the created tables and the unknown keys."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    catalog_path = warehouse.listing("catalog")
    write_catalog(data.catalog, catalog_path, order=["line_no"])
    run = run_all(warehouse, data.log, data.delivery, catalog_path, data.spec)

    raw_df = union_planned_tables(
        warehouse, run.raw_plans, "event_date DATE", lambda _: ["event_date"]
    )
    report_totals = report_day_totals(warehouse, run.report_plans)
    final_counts = (
        union_by_name(
            [
                raw_df.withColumns({"kind": lit("raw"), "events": lit(1)}),
                report_totals.withColumns(
                    {"kind": lit("report"), "events": col("report_times")}
                ),
            ]
        )
        .groupBy("kind", col("event_name").alias("name"))
        .agg(
            F.sum("events").alias("final_events"),
            count_distinct("event_date").alias("n_days"),
        )
    )
    initial_counts = literal_rows(
        spark,
        [(*table_key, n_events) for table_key, n_events in run.created.items()],
        "kind STRING, name STRING, created_events BIGINT",
    )
    unknown_keys = run.unknown_keys.select(lit("unknown_key"), "param_key").toDF(
        "kind", "name"
    )
    return union_by_name(
        [
            initial_counts.join(final_counts, ["kind", "name"], "left").fillna(0),
            unknown_keys,
        ]
    )


def catch_up_daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivery's purchases by arrival date, and return the load history."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    plan = presets.PURCHASE_REPORT
    create_all(warehouse, data.log, [plan.table], [plan])
    history = catch_up(warehouse, data.log, data.delivery, [plan.table], [plan])
    return (
        history.read().drop("event_name").withColumnRenamed("report_times", plan.times)
    )


def raw_tables_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a raw table for each event type in the catalog, and profile the parameter columns."""
    data = DataFolder(spark, sf_dir)
    return column_profile(
        _create_raw_warehouse(data.log, *data.raw_plans), data.raw_plans
    )


def raw_tables_from_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the raw tables from a catalog inferred from the log, and profile them."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    spec = replace(data.spec, table_shape=TableShape(rename_unsafe=True))
    with temporary_folder(spark, "discovery") as temp_dir:
        catalog = materialize(discover_catalog(data.grown_log), temp_dir)
        plans = plan_raw_tables(catalog, spec)
        write_catalog(catalog, warehouse.listing("catalog"))
        create_raw_tables(warehouse, data.grown_log, plans)
        write_sorted_csv(
            find_unknown_keys(catalog, spec), warehouse.listing("unknown_keys")
        )
    return column_profile(warehouse, plans).drop("n_distinct")


def fan_out_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create and update each event type's raw table and report, and return the daily counts."""
    data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    fan_out(warehouse, data.log, data.delivery, data.raw_plans, data.report_plans)
    report_totals = report_day_totals(warehouse, data.report_plans)
    return day_profile(warehouse, data.raw_plans).join(report_totals, TABLE_DAY, "full")


def warehouse_migrate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate to the next catalog and spec, load the delivery, and summarize each column."""
    old_data = DataFolder(spark, sf_dir)
    warehouse = Warehouse.scratch(spark, project="games")
    new_data = old_data.next_version
    view_name = f"event_log_{warehouse.namespace}"
    old_data.log.createTempView(view_name)
    log = open_log(spark, f"table:{view_name}")
    create_all(warehouse, log, old_data.raw_plans, old_data.report_plans)
    actions = migrate(warehouse, log, new_data.raw_plans, new_data.report_plans)
    days = distinct_values(new_data.delivery, "event_date")
    run_concurrently(
        spark,
        lambda: merge_raw_tables(warehouse, new_data.delivery, new_data.raw_plans),
        lambda: refresh_reports(
            warehouse, log.unionByName(new_data.delivery), new_data.report_plans, days
        ),
    )
    spark.catalog.dropTempView(view_name)
    return union_by_name(
        [
            _column_totals(
                warehouse, "raw", [*old_data.raw_plans, *new_data.raw_plans], actions
            ),
            _column_totals(
                warehouse,
                "report",
                [*old_data.report_plans, *new_data.report_plans],
                actions,
            ),
        ]
    )


def raw_tables_expire(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply 14-day retention to the raw tables, merge the full updated log, and count rows per day."""
    data, keep_days = DataFolder(spark, sf_dir), 14
    plans = data.raw_plans
    warehouse = _create_raw_warehouse(data.log, *plans)

    def snapshot_daily_counts(count_col: str) -> DataFrame:
        dates_df = union_planned_tables(
            warehouse, plans, "event_date DATE", lambda _: ["event_date"]
        )
        return materialize(
            dates_df.groupBy(*TABLE_DAY).agg(count("*").alias(count_col))
        )

    counts = {"n_created": snapshot_daily_counts("n_created")}
    is_expired = lit(False)
    latest_day = data.log.agg(F.max("event_date")).first()[0]
    if latest_day:
        expire_days(warehouse.tables(["raw_data"]), keep_days, latest_day)
        is_expired = col("event_date") <= latest_day - timedelta(keep_days)
    counts["n_kept"] = snapshot_daily_counts("n_kept")
    merge_raw_tables(warehouse, data.grown_log, plans)
    counts["n_final"] = snapshot_daily_counts("n_final")
    log_dates_df = filter_events(
        data.grown_log, *[plan.event_name for plan in plans]
    ).select(*TABLE_DAY)
    return (
        union_by_name([log_dates_df, *counts.values()])
        .groupBy(*TABLE_DAY, is_expired.alias("expired"))
        .agg(*[total(name).alias(name) for name in counts])
    )


def create_raw_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the raw purchase table and return its rows."""
    return (
        _create_raw_warehouse(DataFolder(spark, sf_dir).log, presets.PURCHASE)
        .raw("purchase")
        .read()
    )


def raw_table_create_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the raw ad view table with typed, renamed and numbered parameter columns."""
    return (
        _create_raw_warehouse(DataFolder(spark, sf_dir).log, presets.AD_VIEW)
        .raw("ad_view")
        .read()
    )


def raw_table_base_fields_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a raw table for an event type without parameters, with a derived UTC hour column."""
    date_field, timestamp_field, *other_fields = TableShape().leading_fields
    shape = TableShape(
        (
            date_field,
            timestamp_field,
            ("event_hour", f"hour({EVENT_TIME})"),
            *other_fields,
        )
    )
    plan = TablePlan("promo_open", shape=shape)
    return (
        _create_raw_warehouse(DataFolder(spark, sf_dir).log, plan)
        .raw(plan.event_name)
        .read()
    )


def flatten_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load screen opens with a strict cast, and return both the valid and the quarantined rows."""
    dwell_param = Param("dwellMs", STRING_SLOT, "BIGINT")
    params = (presets.GROUP_ID, Param("screen", STRING_SLOT), dwell_param)
    warehouse = Warehouse.scratch(spark)
    plan = TablePlan("screen_open", params)
    quarantine = create_with_quarantine(warehouse, DataFolder(spark, sf_dir).log, plan)
    event_cols = ["event_date", "event_timestamp", USER]
    valid_df = warehouse.raw(plan.event_name).read()
    return union_by_name(
        [
            valid_df.select(*event_cols, lit(OK).alias("status"), *plan.param_names),
            quarantine.read().select(*event_cols, "status"),
        ]
    )


def raw_tables_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivery into every raw table, and count rows per day before and after."""
    data = DataFolder(spark, sf_dir)
    warehouse = _create_raw_warehouse(data.log, *data.raw_plans)
    # No need to materialize: a read fixes its file listing, and a merge only appends files.
    before_df = day_profile(warehouse, data.raw_plans).select(
        *TABLE_DAY, col("n_rows").alias("was")
    )
    merge_raw_tables(warehouse, data.delivery, data.raw_plans)
    n_before = coalesce("was", lit(0))
    return (
        day_profile(warehouse, data.raw_plans)
        .join(before_df, TABLE_DAY, "left")
        .select(
            *TABLE_DAY,
            n_before.alias("n_before"),
            (col("n_rows") - n_before).alias("n_inserted"),
            col("n_rows").alias("n_after"),
            "n_users",
            "n_param_values",
        )
    )


def merge_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate an interrupted merge, resume it, rerun it, and count identity keys per table.

    At the interruption, half the tables have committed the load, and one more has written its rows
    without recording the commit.
    """
    data = DataFolder(spark, sf_dir)
    load_id = "delivery"
    plans = data.raw_plans
    warehouse = _create_raw_warehouse(data.log, *plans)
    midpoint = len(plans) // 2
    merge_raw_tables(warehouse, data.delivery, plans[:midpoint], load_id=load_id)
    if plans:
        table = warehouse.raw(plans[midpoint].event_name)
        pending_load = Load(table, load_id)
        pending_load.stage(
            Change(find_new_rows(flatten(data.delivery, plans[midpoint]), table.read()))
        )
        pending_load.apply()
    for _ in range(2):
        warehouse = Warehouse(spark, warehouse.root, warehouse.namespace)
        merge_raw_tables(warehouse, data.delivery, plans, load_id=load_id)

    schema = f"{USER} STRING, id STRING, platform STRING, event_timestamp BIGINT"
    key_cols = [*INSTALLATION, "event_timestamp"]
    identities = union_planned_tables(warehouse, plans, schema, lambda _: key_cols)
    counts = identities.groupBy("event_name").agg(
        count("*").alias("n_rows"),
        count_if(~has_identity()).alias("n_null_identity"),
        count_distinct(struct(*key_cols)).alias("n_identities"),
    )
    event_names_df = literal_rows(
        spark, [(plan.event_name,) for plan in plans], "event_name STRING"
    )
    return event_names_df.join(counts, "event_name", "left").fillna(0)


def merge_raw_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivery into the level start table, and return the inserted rows."""
    data = DataFolder(spark, sf_dir)
    plan = presets.LEVEL_START
    load_id = "delivery"
    warehouse = _create_raw_warehouse(data.log, plan)
    merge_raw_tables(warehouse, data.delivery, [plan], load_id=load_id)
    return (
        Load(warehouse.raw(plan.event_name), load_id)
        .appended_rows()
        .select(*plan.column_names)
    )


def raw_table_merge_whole_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full updated log into the purchase table, and return the table."""
    data = DataFolder(spark, sf_dir)
    warehouse = _create_raw_warehouse(data.log, presets.PURCHASE)
    merge_raw_tables(warehouse, data.grown_log, [presets.PURCHASE])
    return warehouse.raw("purchase").read()


def merge_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the same delivery twice using null-safe equality, and return the ad view table."""
    data = DataFolder(spark, sf_dir)
    plan = TablePlan("ad_view", (presets.REQUEST_ID,))
    plan = plan.with_base_columns({"event_date", *IDENTITY, "country"})
    warehouse = _create_raw_warehouse(data.log, plan)
    for _ in range(2):
        merge_raw_tables(warehouse, data.delivery, [plan], Match(IDENTITY, "<=>"))
    return warehouse.raw(plan.event_name).read()


def report_tables_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create every configured report, and return all their cells in long format."""
    data = DataFolder(spark, sf_dir)
    return report_cells(
        _create_report_warehouse(data.log, *data.report_plans), data.report_plans
    )


def purchase_report_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a report of purchases, revenue and buyers by day, app, platform, country and group."""
    warehouse = _create_report_warehouse(
        DataFolder(spark, sf_dir).log, presets.PURCHASE_REPORT
    )
    return warehouse.report("purchase").read()


def count_only_report_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create an ad view count report whose drop list leaves numbered and backfilled columns intact."""
    params = (
        presets.GROUP_ID,
        *presets.AD_FORMATS,
        *presets.PLACEMENT_IDS,
        presets.REQUEST_ID,
    )
    plan = ReportPlan(
        TablePlan("ad_view", params), ("requestId", "placementId", "group_id")
    )
    return (
        _create_report_warehouse(DataFolder(spark, sf_dir).log, plan)
        .report(plan.event_name)
        .read()
    )


def create_report_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a report of level starts and distinct players, with the level as a dimension."""
    plan = ReportPlan(
        presets.LEVEL_START, measures=(Measure(USER, "players", "count", True),)
    )
    return (
        _create_report_warehouse(DataFolder(spark, sf_dir).log, plan)
        .report(plan.event_name)
        .read()
    )


def report_tables_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the delivery's dates in every report, and compare group counts before and after."""
    data = DataFolder(spark, sf_dir)
    plans = data.report_plans
    days = distinct_values(data.delivery, "event_date")
    warehouse = _create_report_warehouse(data.log, *plans)
    before_df = materialize(_report_group_counts(warehouse, plans, "times_before"))
    refresh_reports(warehouse, data.grown_log, plans, days)
    return (
        union_by_name(
            [before_df, _report_group_counts(warehouse, plans, "times_after")]
        )
        .groupBy(*TABLE_DAY, "id", "platform", "country", "group_id")
        .agg(*[F.sum(name).alias(name) for name in ("times_before", "times_after")])
        .withColumn("refreshed", col("event_date").isin(days))
    )


def report_refresh_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the purchase report after recomputing its latest day with late-arriving events."""
    data = DataFolder(spark, sf_dir)
    plan = presets.REVENUE_REPORT
    warehouse = _create_report_warehouse(data.log, plan)
    refresh_days = distinct_values(data.log, "event_date")[-1:]
    refresh_reports(warehouse, data.grown_log, [plan], refresh_days)
    return warehouse.report(plan.event_name).read()


def refresh_report_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the engagement report after refreshing only the delivery's latest day."""
    data = DataFolder(spark, sf_dir)
    plan = presets.ENGAGEMENT_REPORT
    warehouse = _create_report_warehouse(data.log, plan)
    refresh_days = distinct_values(data.delivery, "event_date")[-1:]
    refresh_reports(warehouse, data.grown_log, [plan], refresh_days)
    return warehouse.report(plan.event_name).read()


def report_withdraw_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the engagement report after rolling back a delivery."""
    data = DataFolder(spark, sf_dir)
    plan = presets.ENGAGEMENT_REPORT
    warehouse = _create_report_warehouse(data.grown_log, plan)
    refresh_reports(
        warehouse, data.log, [plan], distinct_values(data.delivery, "event_date")
    )
    return warehouse.report(plan.event_name).read()


def clustered_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a clustered table of store visits, and return each day's row count and user ID range."""
    plan = presets.STORE_OPEN
    df = (
        _create_raw_warehouse(DataFolder(spark, sf_dir).log, plan)
        .raw(plan.event_name)
        .read()
    )
    return df.groupBy("event_date").agg(
        count("*").alias("n_rows"),
        count_distinct(struct(*plan.shape.cluster)).alias("n_cluster_keys"),
        F.min(USER).alias("first_user"),
        F.max(USER).alias("last_user"),
    )


def raw_table_layout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the delivery into the purchase table, and report file overlaps per date partition."""
    data = DataFolder(spark, sf_dir)
    warehouse = _create_raw_warehouse(data.log, presets.PURCHASE)
    merge_raw_tables(warehouse, data.delivery, [presets.PURCHASE])
    return file_overlaps(warehouse.raw("purchase"))


def raw_table_recluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the delivery to an ad view table, recluster it, and return daily statistics."""
    data = DataFolder(spark, sf_dir)
    plan = TablePlan("ad_view", (replace(presets.REVENUE_MICROS, cast_type="BIGINT"),))
    warehouse = _create_raw_warehouse(data.log, plan)
    append_raw_tables(warehouse, data.delivery, [plan])
    table = warehouse.raw(plan.event_name)
    recluster(table)
    cluster_key_stats = (
        table.read()
        .withColumn("file", input_file_name())
        .groupBy("event_date", "file", *plan.shape.cluster)
        .agg(
            count("*").alias("n_rows"), F.sum("revenue_micros").alias("revenue_micros")
        )
    )
    return cluster_key_stats.groupBy("event_date").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct(USER).alias("n_users"),
        count_distinct(struct(*plan.shape.cluster)).alias("n_cluster_keys"),
        F.sum("revenue_micros").alias("revenue_micros"),
        count_distinct("file").alias("n_files"),
    )


def raw_table_add_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add two parameters to the purchase table, rebuilding it after the merge's schema mismatch."""
    data = DataFolder(spark, sf_dir)
    old_plan = TablePlan("purchase", (presets.GROUP_ID, presets.ITEM_ID))
    added_params = (Param("item_id", INT_SLOT), Param("couponCode", STRING_SLOT))
    new_plan = replace(old_plan, params=(*old_plan.params, *added_params))
    warehouse = _create_raw_warehouse(data.grown_log, old_plan)
    try:
        merge_raw_tables(warehouse, data.delivery, [new_plan])
    except SchemaMismatch:
        rebuild_raw_tables(warehouse, data.grown_log, [new_plan])
    return warehouse.raw(new_plan.event_name).read()


def erase_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply user erasure requests to the purchase table and report, and return daily totals."""
    log = DataFolder(spark, sf_dir).log
    plan = presets.REVENUE_REPORT
    warehouse = Warehouse.scratch(spark)
    create_all(warehouse, log, [plan.table], [plan])
    table = warehouse.raw("purchase")
    before_df = materialize(
        table.read().groupBy("event_date").agg(count("*").alias("n_before"))
    )
    erase(warehouse, log, [plan], erasure_requests(log))
    after_df = table.read().select("event_date", lit(1).alias("n_after"))
    report_df = (
        warehouse.report("purchase")
        .read()
        .select("event_date", plan.times, "revenue_cents")
    )
    return (
        union_by_name([before_df, after_df, report_df])
        .groupBy("event_date")
        .agg(
            total("n_before").alias("n_before"),
            (total("n_before") - total("n_after")).alias("n_erased"),
            total("n_after").alias("n_after"),
            total(plan.times).alias(plan.times),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )


def user_profile_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build user profiles, upsert the delivery, and return each profile with its change type."""
    data = DataFolder(spark, sf_dir)
    load_id = "delivery"
    table = Warehouse.scratch(spark).derived("profiles")
    create_profiles(table, data.log)
    update_profiles(table, data.delivery, load_id)
    change_kind = (
        when(col("first_load") == load_id, "inserted")
        .when(col("last_load") == load_id, "updated")
        .otherwise("unchanged")
    )
    profile_cols = [
        "n_events",
        "first_timestamp",
        "last_timestamp",
        "country",
        "version",
    ]
    return read_profiles(table).select(
        USER, "id", *profile_cols, change_kind.alias("change_kind")
    )


def dedupe_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the updated log deduplicated by identity key, and return the resulting rows."""
    table = Warehouse.scratch(spark).derived("unique_events")
    write_deduplicated(table, DataFolder(spark, sf_dir).grown_log)
    return with_app_id(table.read()).select(
        *IDENTITY, "event_date", "received_at", "n_copies"
    )


def sample_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all events for a 10 percent user sample, and flag whether each user was sampled."""
    log, fraction = DataFolder(spark, sf_dir).log, 0.1
    write_user_sample(Warehouse.scratch(spark).derived("user_sample"), log, fraction)
    users = log.filter(isnotnull(USER)).groupBy(USER).agg(count("*").alias("n_events"))
    return users.withColumn("in_sample", is_sampled(fraction))


def _create_raw_warehouse(log: DataFrame, *plans: TablePlan) -> Warehouse:
    warehouse = Warehouse.scratch(log.sparkSession)
    create_raw_tables(warehouse, log, plans)
    return warehouse


def _create_report_warehouse(log: DataFrame, *plans: ReportPlan) -> Warehouse:
    warehouse = Warehouse.scratch(log.sparkSession)
    create_reports(warehouse, log, plans)
    return warehouse


def _column_totals(
    warehouse: Warehouse,
    kind: str,
    plan_versions: Sequence[TablePlan | ReportPlan],
    actions: Mapping[tuple[str, str], str],
) -> DataFrame:
    """Summarize the parameters or measures in each table's latest plan, with its migration action."""
    plans = list({plan.table_name: plan for plan in plan_versions}.values())

    def get_value_columns(plan: TablePlan | ReportPlan) -> list[str]:
        return plan.param_names if kind == "raw" else plan.measure_names

    def build_cell_struct(name: str) -> Column:
        amount = (lit(None) if kind == "raw" else column(name)).try_cast("double")
        fields = {
            "name": lit(name),
            "is_filled": column(name).isNotNull(),
            "amount": amount,
        }
        return struct(
            *[value.alias(field_name) for field_name, value in fields.items()]
        )

    columns_df = literal_rows(
        warehouse.spark,
        [
            (kind, p.event_name, n, actions[kind, p.table_name])
            for p in plans
            for n in get_value_columns(p)
        ],
        "kind STRING, event_name STRING, column_name STRING, action STRING",
    )
    unpivoted_df = union_planned_tables(
        warehouse,
        [plan for plan in plans if get_value_columns(plan)],
        "column_name STRING, is_filled BOOLEAN, amount DOUBLE",
        lambda plan: [inline(array(*map(build_cell_struct, get_value_columns(plan))))],
    )
    join_keys = ["event_name", "column_name"]
    metric_cols = ["n_rows", "n_filled", "total"]
    stats_df = unpivoted_df.groupBy(*join_keys).agg(
        count("*"), count_if("is_filled"), F.sum("amount")
    )
    joined_df = columns_df.join(
        stats_df.toDF(*join_keys, *metric_cols), join_keys, "left"
    )
    return joined_df.select(*columns_df.columns, *metric_cols).fillna(
        0, ["n_rows", "n_filled"]
    )


def _report_group_counts(
    warehouse: Warehouse, plans: Sequence[ReportPlan], count_col: str
) -> DataFrame:
    def build_projection(plan: ReportPlan) -> list:
        param_cols = {
            (p.key, p.slot): col(n) for n, p in plan.table.param_columns.items()
        }
        group_id = param_cols.get(("group_id", INT_SLOT), lit(None)).cast("long")
        return ["event_date", "id", "platform", "country", group_id, plan.times]

    group_schema = (
        "event_date DATE, id STRING, platform STRING, country STRING, group_id BIGINT"
    )
    return union_planned_tables(
        warehouse, plans, f"{group_schema}, {count_col} BIGINT", build_projection
    )
