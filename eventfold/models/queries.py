"""Entry points that train each model on a data folder's log, holding out the last week."""

from pyspark.sql import DataFrame, SparkSession

from eventfold.models import ad_taps, churn, forecast, offers, segments
from eventfold.models.training import holdout_cutoff
from eventfold.sources.folder import DataFolder
from eventfold.storage import materialize, new_folder


def churn_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each recently active user."""
    log = DataFolder(spark, sf_dir).log
    model_path = str(new_folder(spark, "churn-model"))
    user_weeks = materialize(churn.build_user_week_features(log, holdout_cutoff(log)))
    churn.train(user_weeks, model_path)
    return churn.score(user_weeks, model_path)


def ad_tap_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted tap probability and actual outcome for last week's ad impressions."""
    log = DataFolder(spark, sf_dir).log
    model_path = str(new_folder(spark, "tap-model"))
    impressions = materialize(ad_taps.get_ad_impressions(log))
    cutoff = holdout_cutoff(log)
    ad_taps.train(impressions, cutoff, model_path)
    return ad_taps.score(impressions, cutoff, model_path)


def user_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of five segments, and write the centroids and sizes to Parquet."""
    users = segments.segment_users(DataFolder(spark, sf_dir).log)
    segments.describe_segments(users).write.parquet(str(new_folder(spark, "segments")))
    return users


def item_recommendation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five items for each buyer."""
    log = DataFolder(spark, sf_dir).log
    return offers.recommend(offers.get_purchase_history(log, holdout_cutoff(log)))


def active_users_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily active users per app, platform and country for the holdout week."""
    log = DataFolder(spark, sf_dir).log
    return forecast.forecast_users(log, holdout_cutoff(log))
