"""Tests that evaluate the models on holdout dates against simple baselines."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from lanemart import tables
from lanemart.errors import ConvergenceError
from lanemart.feeds import B2C, CATALOG
from lanemart.models import (
    assortment,
    cancellation,
    churn,
    demand,
    imputation,
    segments,
)
from lanemart.models.classifier import train_classifier
from tests.support.compare import column, values
from tests.support.rows import DAY, make_df, make_listing, make_order_line

JULY = date(2024, 7, 1)


def compute_auc(labels: list[bool], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def get_most_common_label(counts: Counter):
    return min(counts, key=lambda label: (-counts[label], label))


ALL_ORDERS_SQL = """
    SELECT order_date, network_order_id, bool_or(lower(status) = 'cancelled'), max(seller_np)
    FROM consumer_lines WHERE network_order_id IS NOT NULL GROUP BY ALL"""


def compute_auc_gain_and_bias(
    predictions: list, orders: list[tuple]
) -> tuple[float, float]:
    """Return the AUC gain over a per-app cancellation rate baseline and the absolute mean bias."""
    history = pd.DataFrame(
        [order[2:] for order in orders if order[0] < JULY], columns=["y", "app"]
    )
    rate_by_app = history.groupby("app").y.mean()
    app_by_order = {order[:2]: order[3] for order in orders}
    baseline = [
        rate_by_app.get(app_by_order[row[:2]], history.y.mean()) for row in predictions
    ]
    labels = [row.is_cancelled for row in predictions]
    scores = [row.cancel_probability for row in predictions]
    auc_gain = compute_auc(labels, scores) - compute_auc(labels, baseline)
    return auc_gain, abs(np.mean(scores) - np.mean(labels))


def test_feature_count_is_independent_of_row_count_and_training_must_converge(
    spark, tmp_path
):
    def train_and_count_features(num_rows: int, **options) -> int:
        train_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "id % 3 = 0 AS won", "id % 5 / 5 AS size", "string(id % 6) AS kind"
        )
        model_path = train_classifier(
            train_df, str(tmp_path), "won", ["size"], ["kind"], **options
        )
        return PipelineModel.load(model_path).stages[-1].numFeatures

    assert (
        train_and_count_features(10, category_buckets=64)
        == train_and_count_features(50_000, category_buckets=64)
        == 1 + 64
    )
    with pytest.raises(ConvergenceError):
        train_and_count_features(100, max_steps=2)


def test_cancellation_features_do_not_leak_post_order_updates(spark, postal):
    original_line = make_order_line(order_status="Created")
    cancelled_line = original_line | {
        "order_status": "Cancelled",
        "cancellation_code": "001",
        "landed_at": None,
    }
    before_df, after_df = (
        cancellation.build_order_features(
            make_df(spark, B2C.schema, lines), postal
        ).drop("is_cancelled")
        for lines in ([original_line], [original_line, cancelled_line])
    )
    assert values(before_df) == values(after_df)


def test_churn_features_do_not_leak_future_months(spark):
    sale = {"provider_key": "p", "order_date": DAY, "network_order_id": "o1"}
    one_month_df, two_months_df = (
        churn.build_seller_month_features(
            make_df(spark, tables.B2C_FACT.schema, sales)
        ).drop("sells_next_month")
        for sales in ([sale], [sale, sale | {"order_date": date(2024, 4, 2)}])
    )
    assert values(one_month_df) == values(two_months_df)[:1]


def test_forecast_is_unaffected_by_outlier_or_holdout_data(spark):
    def get_baseline_orders(day: date) -> int:
        return 150 if day.weekday() >= 5 else 100

    days = [DAY + timedelta(n) for n in range(84)]
    orders_by_day = (
        {day: get_baseline_orders(day) for day in days}
        | {days[60]: 9000}
        | dict.fromkeys(days[70:], 1)
    )
    rows = (
        {
            "order_date": day,
            "delivery_state_code": "NM",
            "total_orders_delivered": count,
        }
        for day, count in orders_by_day.items()
    )
    forecast_df = demand.backtest_demand(
        make_df(spark, tables.DISTRICT_DAILY.schema, rows)
    )
    expected = [(day, get_baseline_orders(day)) for day in days[70:]]
    assert values(forecast_df, "forecast_date", "forecast_orders") == expected


def compute_best_split_cost(profiles: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(50):
        centroids = rng.choice(profiles, 4, replace=False)
        for _ in range(25):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tea_orders", [[5], [0, 0, 500], [0, 1, 2, 1000, 1000]])
def test_small_input_gets_one_segment_per_distinct_profile(spark, tea_orders):
    rows = (
        {"delivery_state_code": "NM", "delivery_district": f"d{index}"}
        | {"category": category, "total_orders_delivered": order_count}
        for index, tea_count in enumerate(tea_orders)
        for category, order_count in (("Tea", tea_count), ("Rice", 1000 - tea_count))
    )
    assignments = segments.segment_districts(
        make_df(spark, tables.CATEGORY_DAILY.schema, rows)
    ).collect()
    assert len({row.segment for row in assignments}) == len(set(tea_orders))
    assert [row.distance for row in assignments] == pytest.approx([0] * len(tea_orders))


def test_imputation_returns_null_without_training_data(spark):
    predictions_df = imputation.impute_sub_categories(
        make_df(spark, B2C.schema, [make_order_line()]), DAY
    )
    assert column(predictions_df, "predicted_sub_category") == [None]


def test_recommendations_fall_back_to_popularity_for_seller_without_peers(spark):
    offers = {"a": "Tea Rice", "b": "Tea Rice Salt", "c": "Tea Oil", "loner": "Kites"}
    listings = [
        make_listing(seller, sub_category=name)
        for seller in offers
        for name in offers[seller].split()
    ]
    recommendations_df = assortment.recommend_assortment(
        make_df(spark, CATALOG.schema, listings), JULY
    )
    fallback_df = recommendations_df.where("provider_key = 'appa-loner'").select(
        "suggestion_rank", "sub_category"
    )
    assert values(fallback_df) == [(1, "Tea"), (2, "Rice"), (3, "Oil")]


def test_models_scale_with_row_count_not_label_cardinality(spark):
    # Synthetic data: each of 2,000 sellers or districts has one shared label and one unique label.
    labels_df = spark.range(2_000, numPartitions=2).selectExpr(
        "string(id) AS owner", "explode(array('common', string(id))) AS label"
    )
    offers_df = labels_df.toDF("provider_key", "sub_category")
    candidates_df = assortment.score_peer_candidates(
        offers_df, assortment.assign_peer_groups(offers_df, per_seller=3)
    )
    assert candidates_df.count() <= 12 * (2 + 3) * 2_000

    shares_df = labels_df.selectExpr(
        "'NM' AS delivery_state_code",
        "owner AS delivery_district",
        "label AS category",
        "0.5D AS share",
    )
    feature_vectors = column(
        segments.build_sparse_features(shares_df).limit(1), "features"
    )
    assert feature_vectors[0].values.tolist() == [0.5, 0.5]
