"""Test that models beat their baselines on the holdout week without data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from eventfold.models import offers, queries, segments
from eventfold.models.training import holdout_cutoff
from eventfold.sources.folder import DataFolder
from tests.helpers import DAY_1, event, make_log, run_sql

CUTOFF = "(SELECT max(event_date) - 7 FROM event_log)"


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def as_set(table, n_columns=None):
    return {tuple(row.values())[:n_columns] for row in table.to_pylist()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_churn_auc_is_at_least_idle_days_baseline(spark, folders, folder):
    result = queries.churn_prediction(spark, folders[folder]).toArrow()
    reference_sql = f"""
        SELECT user_pseudo_id, min(age) FILTER (age >= 0) AS idle_days, min(age) >= 0
        FROM (SELECT *, {CUTOFF} - event_date AS age FROM event_log)
        WHERE user_pseudo_id IS NOT NULL GROUP BY 1 HAVING idle_days < 7"""
    assert as_set(result, 3) == as_set(run_sql(folders[folder], reference_sql))
    users = result.to_pandas()
    baseline_auc = area_under_curve(users.idle_days, users.churned)
    assert area_under_curve(users.churn_score, users.churned) >= baseline_auc


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_tap_scores_meet_auc_threshold_and_are_calibrated(spark, folders, folder):
    result = queries.ad_tap_prediction(spark, folders[folder]).toArrow()
    reference_sql = f"""
        SELECT list_filter(event_params, lambda p: p.key = 'requestId')[1].value.int_value AS id,
               min(event_date) FILTER (event_name = 'ad_view') AS day,
               bool_or(event_name = 'ad_tap')
        FROM event_log WHERE id IS NOT NULL GROUP BY 1 HAVING day > {CUTOFF}"""
    assert as_set(result, 3) == as_set(run_sql(folders[folder], reference_sql))
    ads = result.to_pandas()
    assert area_under_curve(ads.tap_score, ads.tapped) >= 0.7
    assert ads.tap_score.mean() == pytest.approx(ads.tapped.mean(), abs=0.04)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, folders, folder):
    users = queries.user_segments(spark, folders[folder]).toPandas()
    features = np.log1p(users[list(segments.COUNTED_EVENTS)])
    centroids = features.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    inertia = distances[users.index, users.segment].sum()
    assert inertia <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, folders):
    log = DataFolder(spark, folders["sf0.1"]).log
    cutoff = holdout_cutoff(log)
    holdout_df = log.where(col("event_date") > cutoff)
    train_items, holdout_items = (
        offers.get_purchase_history(df, day)
        .toPandas()
        .groupby("user_pseudo_id")
        .item_id.agg(set)
        for df, day in ((log, cutoff), (holdout_df, cutoff + timedelta(7)))
    )
    n_buyers = train_items.explode().value_counts()
    best_sellers = sorted(n_buyers.index, key=lambda item: (-n_buyers[item], item))
    recommendations = queries.item_recommendation(spark, folders["sf0.1"]).toPandas()
    assert set(recommendations.user_pseudo_id) == set(train_items.index)
    hits = baseline_hits = 0
    for user, user_recs in recommendations.sort_values("offer_rank").groupby(
        "user_pseudo_id"
    ):
        assert (
            list(user_recs.offer_rank) == [1, 2, 3, 4, 5]
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.item_id) - train_items[user]) == 5
        actual_items = holdout_items.get(user, set())
        hits += not actual_items.isdisjoint(user_recs.item_id)
        baseline_hits += not actual_items.isdisjoint(
            [i for i in best_sellers if i not in train_items[user]][:5]
        )
    assert hits > 1.5 * baseline_hits


def test_oldest_purchase_contributes_to_recommendation_score(spark):
    purchases = [event("purchase", at=n, user="long", itemId=n) for n in range(10)]
    for buyer in range(30):
        purchases += [
            event("purchase", item, f"pair {buyer}", itemId=item) for item in (0, 50)
        ]
    purchases += [
        event("purchase", user=f"single {buyer}", itemId=60) for buyer in range(31)
    ]
    recommendations_df = offers.recommend(
        offers.get_purchase_history(make_log(spark, *purchases), DAY_1)
    )
    ranked = (
        recommendations_df.where("user_pseudo_id = 'long'")
        .orderBy("offer_rank")
        .collect()
    )
    assert [row.item_id for row in ranked] == [50, 60]
    assert ranked[0].score == pytest.approx(0.9**9 * (30 + 10 * 30 / 101) / (31 + 10))


def test_recommends_all_unpurchased_items_when_few_remain(spark):
    purchases = [event("purchase", at=n, user="most", itemId=n) for n in range(20)]
    purchases += [event("purchase", user=f"only {n}", itemId=n) for n in (98, 99)]
    recommendations = offers.recommend(
        offers.get_purchase_history(make_log(spark, *purchases), DAY_1)
    ).collect()
    assert {row.item_id for row in recommendations if row.user_pseudo_id == "most"} == {
        98,
        99,
    }
    assert len(recommendations) == 2 + 5 + 5


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_week_baseline(spark, folders, folder):
    result = queries.active_users_forecast(spark, folders[folder]).toArrow()
    reference_sql = f"""
        SELECT app_info.id, platform, geo.country, day,
               count(DISTINCT user_pseudo_id) FILTER (event_date = day),
               count(DISTINCT user_pseudo_id) FILTER (event_date = day - 7)
        FROM event_log, (SELECT {CUTOFF} + range::INT AS day FROM range(1, 8))
        GROUP BY 1, 2, 3, 4 HAVING min(event_date) <= {CUTOFF}"""
    assert as_set(result, 6) == as_set(run_sql(folders[folder], reference_sql))
    forecasts = result.to_pandas()
    errors = (
        forecasts[["forecast_users", "last_week_users"]]
        .sub(forecasts.actual_users, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_users < errors.last_week_users


@pytest.mark.parametrize(
    ("query", "n_keys"),
    [
        (queries.churn_prediction, 1),
        (queries.ad_tap_prediction, 1),
        (queries.item_recommendation, 3),
        (queries.active_users_forecast, 4),
    ],
)
def test_holdout_data_does_not_leak_into_scores(
    spark, folders, tmp_path, query, n_keys
):
    log = DataFolder(spark, folders["sf0.01"]).log
    keep_condition = (col("event_date") <= holdout_cutoff(log)) | (
        col("event_name") == "ad_view"
    )
    log.where(keep_condition).write.parquet(str(tmp_path / "event_log.parquet"))
    full_scores, filtered_scores = (
        {row[:n_keys]: row[-1] for row in query(spark, folder).collect()}
        for folder in (folders["sf0.01"], str(tmp_path))
    )
    assert filtered_scores == pytest.approx(full_scores, abs=1e-6)


def test_models_handle_minimal_training_data(spark, tmp_path):
    log = make_log(
        spark,
        event("purchase"),
        event("ad_view", day=DAY_1 + timedelta(7), requestId=1),
    )
    log.write.parquet(str(tmp_path / "event_log.parquet"))
    assert queries.churn_prediction(
        spark, str(tmp_path)
    ).first().churn_score == pytest.approx(0.5)
    assert queries.ad_tap_prediction(
        spark, str(tmp_path)
    ).first().tap_score == pytest.approx(0.5)
    assert queries.user_segments(spark, str(tmp_path)).first().segment == 0
    assert queries.item_recommendation(spark, str(tmp_path)).isEmpty()
    forecast_df = queries.active_users_forecast(spark, str(tmp_path))
    assert forecast_df.where("forecast_users >= 0").count() == 7
