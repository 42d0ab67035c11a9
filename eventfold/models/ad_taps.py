"""Ad tap (click-through) prediction."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from eventfold.functions.params import INT_SLOT, STRING_SLOT, param
from eventfold.models.training import train_classifier, with_probability
from eventfold.operators.events import filter_events

FEATURES = ("id", "platform", "ad_format", "placement", "ad_network")
N_HASHED_FEATURES = 2**12


def get_ad_impressions(log: DataFrame) -> DataFrame:
    """Return one row per viewed `request_id` with first-view features, `view_date`, `tap_date`."""

    def int_param_as_string(key: str) -> Column:
        return param(key, INT_SLOT).cast("string")

    view = struct(
        col("event_date").alias("view_date"),
        "event_timestamp",
        "app_info.id",
        "platform",
        coalesce(
            int_param_as_string("ad_format"), param("adFormat", STRING_SLOT)
        ).alias("ad_format"),
        coalesce(
            int_param_as_string("placement_id"), int_param_as_string("placementId")
        ).alias("placement"),
        param("adNetwork", STRING_SLOT).alias("ad_network"),
    )
    is_view = col("event_name") == "ad_view"
    return (
        filter_events(log, "ad_view", "ad_tap")
        .withColumn("request_id", param("requestId", INT_SLOT))
        .filter(isnotnull("request_id"))
        .groupBy("request_id")
        .agg(
            F.min(when(is_view, view)).alias("view"),
            F.min(when(~is_view, col("event_date"))).alias("tap_date"),
        )
        .filter(isnotnull("view"))
        .select("request_id", "view.*", "tap_date")
    )


def train(impressions: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on views and taps up to the cutoff. Feature hashing handles unseen categories."""
    label = (col("tap_date") <= cutoff).eqNullSafe(True).alias("label")
    train_df = impressions.filter(col("view_date") <= cutoff).select(*FEATURES, label)
    hasher = FeatureHasher(
        numFeatures=N_HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    )
    train_classifier(train_df, hasher, model_path)


def score(impressions: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Predict `tap_score` with the saved model for ads first viewed after the cutoff."""
    scored = with_probability(
        impressions.filter(col("view_date") > cutoff), model_path, "tap_score"
    )
    tapped = isnotnull("tap_date").alias("tapped")
    return scored.select("request_id", "view_date", tapped, "tap_score")
