"""Churn prediction: which of last week's active users will be inactive next week."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_diff,
    expr,
    lit,
    pmod,
    when,
)

from eventfold.functions.aggregates import count_events_of_type
from eventfold.models.training import (
    DAYS_PER_WEEK,
    train_classifier,
    weeks_before,
    with_probability,
)
from eventfold.operators.events import user_events
from eventfold.plans.spec import USER

FEATURES = {
    "idle": "idle_days",
    "log_idle": "log1p(idle_days)",
    "log_days": "log(n_days)",
    "log_days_before": "log1p(coalesce(n_days_before, 0))",
    "idle_despite_habit": "idle_days * log(n_days + coalesce(n_days_before, 0))",
    "log_events_per_day": "log(n_events / n_days)",
    "is_new": "n_launches > 0",
    "has_bought": "n_purchases > 0",
    "left_by_removing": "removed_days_ago <=> idle_days",
    "is_oldest_week": "week > 0 AND week = oldest_week",
}


def build_user_week_features(log: DataFrame, cutoff: date) -> DataFrame:
    """Return features and a `churned` label for each user and active `week` up to the cutoff.

    Features use that week and the previous one. The label uses the following week, so only week 0
    rows depend on data after the cutoff.
    """
    days_ago = pmod(date_diff(lit(cutoff), "event_date"), lit(DAYS_PER_WEEK))
    is_uninstall = col("event_name") == "app_remove"
    user_weeks = (
        user_events(log)
        .withColumn("days_ago", days_ago)
        .groupBy(USER, weeks_before(cutoff).alias("week"))
        .agg(
            F.min("days_ago").alias("idle_days"),
            bit_count(bit_or(expr("shiftleft(1, days_ago)"))).alias("n_days"),
            count("*").alias("n_events"),
            count_events_of_type("first_launch").alias("n_launches"),
            count_events_of_type("purchase").alias("n_purchases"),
            F.min(when(is_uninstall, col("days_ago"))).alias("removed_days_ago"),
        )
    )
    user_window = Window.partitionBy(USER).orderBy("week")
    return (
        user_weeks.withColumn(
            "n_days_before", F.max("n_days").over(user_window.rangeBetween(1, 1))
        )
        .withColumn("churned", count("*").over(user_window.rangeBetween(-1, -1)) == 0)
        .filter(col("week") >= 0)
        .withColumn("oldest_week", log.agg(F.max(weeks_before(cutoff))).scalar())
        .withColumns({name: expr(sql).cast("double") for name, sql in FEATURES.items()})
        .select(USER, "week", "idle_days", "churned", *FEATURES)
    )


def train(user_weeks: DataFrame, model_path: str) -> None:
    """Train on the weeks whose label was known by the cutoff, and save the model."""
    train_df = user_weeks.filter(col("week") > 0).select(
        *FEATURES, col("churned").alias("label")
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train_classifier(train_df, assembler, model_path)


def score(user_weeks: DataFrame, model_path: str) -> DataFrame:
    """Predict `churn_score` with the saved model for users active in the week up to the cutoff."""
    scored = with_probability(
        user_weeks.filter(col("week") == 0), model_path, "churn_score"
    )
    return scored.select(USER, "idle_days", "churned", "churn_score")
