"""Query entry points that run each approximate aggregation against a data folder's log."""

from pyspark.sql import DataFrame, SparkSession

from eventfold.estimates import params, users
from eventfold.sources.folder import DataFolder
from eventfold.storage import Warehouse


def approx_report_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per event type, day, app and platform."""
    return users.daily_users(DataFolder(spark, sf_dir).log)


def approx_users_from_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily user sketches and roll them up into weekly and all-time distinct counts."""
    table = Warehouse.scratch(spark).derived("user_summaries")
    table.create(users.user_summaries(DataFolder(spark, sf_dir).log))
    return users.users_from_summaries(table.read())


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of event types in an app."""
    return users.audience_overlap(DataFolder(spark, sf_dir).log)


def approx_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find user IDs, such as shared or test IDs, that generate at least 1% of an app's events."""
    return users.heavy_users(DataFolder(spark, sf_dir).log)


def approx_param_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each numeric parameter."""
    return params.quantiles(DataFolder(spark, sf_dir).log)


def approx_param_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each parameter's cardinality to identify those unsuitable as dimensions."""
    return params.cardinalities(DataFolder(spark, sf_dir).log)
