"""Forecast next week's daily active users per app, platform and country."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    weekday,
)

from eventfold.functions.frames import literal_rows, union_by_name
from eventfold.models.training import DAYS_PER_WEEK, weeks_before
from eventfold.operators.joins import join_on
from eventfold.plans.spec import USER
from eventfold.storage import materialize, temporary_folder

SERIES = ("id", "platform", "country")
FEATURES = ("recent_mean", "long_mean", "weekday_mean")
LONG_WEEKS = 4


def forecast_users(log: DataFrame, cutoff: date) -> DataFrame:
    """Return actual, prior-week and forecast users per known series for 7 days after the cutoff.

    A single regression, fitted on all series and earlier weeks, combines last week's mean, the
    long-term mean and the weekday mean. Series are weighted by inverse size, since the variance of
    a count grows with its mean. The forecast is the median of a Poisson distribution with the
    predicted mean, which minimises absolute error.
    """
    daily_counts = log.groupBy(
        "app_info.id", "platform", "geo.country", "event_date"
    ).agg(count_distinct(USER).alias("actual_users"))
    with temporary_folder(log.sparkSession, "series") as temp_dir:
        daily_features = materialize(
            _build_daily_features(materialize(daily_counts, temp_dir), cutoff)
        )
    features = array_to_vector(array(*FEATURES)).alias("features")
    # Two synthetic constant-series rows keep the fit defined when there is no earlier week.
    schema = ", ".join(f"{name} DOUBLE" for name in ("actual_users", *FEATURES))
    prior = literal_rows(
        log.sparkSession, [(n,) * (len(FEATURES) + 1) for n in (1, 2)], schema
    )
    train_df = union_by_name([prior, daily_features.filter(col("week") >= 0)]).select(
        features,
        col("actual_users").alias("label"),
        (1 / (1 + col("long_mean"))).alias("weight"),
    )
    model = LinearRegression(
        weightCol="weight", fitIntercept=False, standardization=False, regParam=1e-4
    ).fit(train_df)
    median = greatest(floor(col("prediction") + 1 / 3), lit(0)).cast("double")
    return model.transform(
        daily_features.filter(col("week") < 0).select("*", features)
    ).select(
        *SERIES,
        "event_date",
        "actual_users",
        "last_week_users",
        median.alias("forecast_users"),
    )


def _build_daily_features(daily_counts: DataFrame, cutoff: date) -> DataFrame:
    """Build features per series and day from earlier weeks only, dropping days that have none."""
    history = daily_counts.filter(col("event_date") <= cutoff)
    date_spine = (
        history.select(*SERIES)
        .distinct()
        .withColumn("start", history.agg(F.min("event_date")).scalar())
        .withColumn(
            "event_date",
            explode(sequence("start", lit(cutoff + timedelta(DAYS_PER_WEEK)))),
        )
    )
    day_window = Window.partitionBy(*SERIES).orderBy("event_date")
    week_window = Window.partitionBy(*SERIES).orderBy("week")
    weekday_window = Window.partitionBy(*SERIES, weekday("event_date")).orderBy("week")
    mean_users = avg("actual_users")
    return (
        join_on(date_spine, daily_counts, [*SERIES, "event_date"], "left")
        .fillna({"actual_users": 0})
        .withColumn("week", weeks_before(cutoff))
        .withColumns(
            {
                "last_week_users": lag("actual_users", DAYS_PER_WEEK, 0).over(
                    day_window
                ),
                "recent_mean": mean_users.over(week_window.rangeBetween(1, 1)),
                "long_mean": mean_users.over(week_window.rangeBetween(1, LONG_WEEKS)),
                "weekday_mean": mean_users.over(
                    weekday_window.rangeBetween(1, LONG_WEEKS)
                ),
            }
        )
        .filter(isnotnull("long_mean"))
        .withColumn("weekday_mean", coalesce("weekday_mean", "long_mean"))
    )
