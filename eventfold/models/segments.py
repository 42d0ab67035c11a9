"""User segmentation by gameplay, ad and purchase activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p

from eventfold.functions.aggregates import count_events_of_type
from eventfold.functions.frames import literal_rows
from eventfold.operators.events import user_events
from eventfold.operators.joins import join_on
from eventfold.plans.spec import USER
from eventfold.session import map_concurrently
from eventfold.storage import materialize, temporary_folder

COUNTED_EVENTS = {
    "n_sessions": "session_begin",
    "n_levels": "level_end",
    "n_ad_views": "ad_view",
    "n_ad_taps": "ad_tap",
    "n_purchases": "purchase",
}
N_STARTS = 3


def segment_users(log: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each user's event counts and `segment`, using k-means on log-transformed counts.

    Many users have identical counts, so the model is fitted on weighted distinct points. The
    lowest-cost model of several initialisations is kept. If there are at most `n_segments` distinct
    points, each gets its own segment.
    """
    counts = [
        count_events_of_type(event_name).alias(name)
        for name, event_name in COUNTED_EVENTS.items()
    ]
    users = materialize(user_events(log).groupBy(USER).agg(*counts))
    with temporary_folder(log.sparkSession, "points") as temp_dir:
        points = materialize(users.groupBy(*COUNTED_EVENTS).count(), temp_dir)
        return _assign_segments(
            users, points.withColumn("features", _feature_vector()), n_segments
        )


def _assign_segments(users: DataFrame, points: DataFrame, n_segments: int) -> DataFrame:
    sample_points = points.select(*COUNTED_EVENTS).take(n_segments + 1)
    if len(sample_points) <= n_segments:
        schema = users.drop(USER).withColumn("segment", lit(0)).schema
        assignments = [
            (*point, segment) for segment, point in enumerate(sorted(sample_points))
        ]
        segment_lookup = literal_rows(users.sparkSession, assignments, schema)
        return join_on(users, segment_lookup, list(COUNTED_EVENTS))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments, seed=seed, maxIter=60, tol=5e-3, weightCol="count"
        )
        return kmeans.setPredictionCol("segment").fit(points)

    models = map_concurrently(users.sparkSession, fit, range(N_STARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", _feature_vector())).drop(
        "features"
    )


def describe_segments(users: DataFrame) -> DataFrame:
    """Return each segment's size and centroid (the mean of each log-transformed count)."""
    centroid = [avg(log1p(name)).alias(f"log_{name}") for name in COUNTED_EVENTS]
    return users.groupBy("segment").agg(count("*").alias("n_users"), *centroid)


def _feature_vector() -> Column:
    return array_to_vector(array(*map(log1p, COUNTED_EVENTS)))
