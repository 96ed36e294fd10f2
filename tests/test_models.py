"""Tests for model quality on held-out orders and invariance to irrelevant input changes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import awkward_shop
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_order,
    create_orders_df,
    create_payments_df,
    count_shuffled_rows,
)
from tillroll.functions.times import start_of_day
from tillroll.plans.models import (
    anomalies,
    demand,
    fraud_risk,
    loyalty,
    queries,
    recommendations,
)
from tillroll.plans.models.queries import FORECAST_CUTOFF, TRAINING_CUTOFF
from tillroll.plans.payments.queries import calibrate_fraud_score
from tillroll.sources import tables

FRAUD_LABELS_SQL = "SELECT order_id, bool_or(fraud_check.is_fraud) FROM shop_payments GROUP BY order_id"


@pytest.fixture(scope="module")
def large_shop(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_shop.write_tables(tmp_path_factory.mktemp("awkward"), seed=3)


def compute_roc_auc(scores: dict, labels: dict) -> float:
    labeled_keys = [key for key in scores if labels.get(key) is not None]
    ranks = pd.Series([scores[key] for key in labeled_keys]).rank().to_numpy()
    is_positive = np.array([labels[key] for key in labeled_keys])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_fraud_scores(spark, dataset_dir) -> dict:
    scores = dict(queries.predict_order_fraud(spark, dataset_dir).collect())
    holdout_sql = """SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                    GROUP BY order_id HAVING min(created_at) >= '2026-01-01'"""
    assert set(scores) == {row[0] for row in run_duckdb_query(dataset_dir, holdout_sql)}
    assert all(0 <= score <= 1 for score in scores.values())
    return scores


def test_fraud_risk_meets_auc_threshold_on_holdout(spark, large_shop):
    labels = dict(run_duckdb_query(large_shop, FRAUD_LABELS_SQL))
    assert compute_roc_auc(get_fraud_scores(spark, large_shop), labels) >= 0.72


def test_fraud_risk_ignores_payments_of_scored_orders(spark, awkward_dir):
    scores = get_fraud_scores(spark, awkward_dir)
    training_payments = tables.payments(spark, awkward_dir).where(
        ~F.col("order_id").isin(list(scores))
    )
    orders = tables.orders(spark, awkward_dir)
    predictions = fraud_risk.fraud_probabilities(
        orders, training_payments, TRAINING_CUTOFF
    )
    assert dict(predictions.collect()) == pytest.approx(scores, abs=1e-6)


def get_repeat_purchase_scores(spark, dataset_dir) -> tuple[dict, dict]:
    ground_truth = run_duckdb_query(
        dataset_dir,
        """SELECT customer_id, count(*) FILTER (created_at < '2026-01-01') AS past,
                  max(created_at) FILTER (created_at < '2026-01-01'),
                  bool_or(created_at >= '2026-01-01' AND created_at < '2026-04-01')
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0""",
    )
    predictions = queries.predict_repeat_purchase(spark, dataset_dir).collect()
    assert_rows_equal(
        [row[:3] for row in predictions], [row[:3] for row in ground_truth]
    )
    assert all(0 <= row.repeat_probability <= 1 for row in predictions)
    return {row[0]: row[3] for row in predictions}, {
        row[0]: row[3] for row in ground_truth
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(
    spark, data_root, scale
):
    scores, labels = get_repeat_purchase_scores(spark, f"{data_root}/{scale}")
    assert compute_roc_auc(scores, labels) >= 0.82
    assert abs(sum(scores.values()) - sum(labels.values())) <= 0.05 * len(scores)


def test_repeat_purchase_model_handles_edge_case_data(spark, awkward_dir):
    get_repeat_purchase_scores(spark, awkward_dir)


def evaluate_segments(spark, dataset_dir) -> tuple[int, float, float]:
    """Return the segment count, nearest-centroid assignment rate and unexplained variance ratio."""
    rows = queries.segment_customers(spark, dataset_dir).collect()
    rfm_sql = """SELECT customer_id, max(max(created_at::DATE)) OVER () - max(created_at::DATE),
                        count(*), sum(unit_price * quantity)::DOUBLE
                 FROM shop_orders
                 WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
                   AND unit_price * quantity > 0
                 GROUP BY customer_id"""
    assert_rows_equal([row[:4] for row in rows], run_duckdb_query(dataset_dir, rfm_sql))
    features = np.log([(row[1] + 1, row[2], row[3]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [features[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    unexplained_variance = ((features - centroids[labels]) ** 2).sum() / (
        features**2
    ).sum()
    return (
        len(segment_ids),
        (squared_distances.argmin(axis=1) == labels).mean(),
        unexplained_variance,
    )


def test_segments_form_compact_clusters(spark, data_dir, large_shop, awkward_dir):
    for dataset_dir in (data_dir, large_shop, awkward_dir):
        segment_count, nearest_centroid_rate, unexplained_variance = evaluate_segments(
            spark, dataset_dir
        )
        assert (
            segment_count == 5
            and nearest_centroid_rate >= 0.98
            and unexplained_variance <= 0.3
        )


def test_customers_with_identical_features_share_a_segment(spark):
    segments = loyalty.customer_segments(
        create_orders_df(spark, [make_order(customer=n) for n in range(3)])
    )
    assert [row.segment for row in segments.collect()] == [0, 0, 0]


def count_recommendation_hits(spark, dataset_dir) -> tuple[int, int]:
    """Count customers with a holdout hit, for the model and for the popularity baseline."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = """SELECT customer_id, upper(product), created_at < '2026-01-01' FROM shop_orders
                   WHERE COLUMNS('customer_id|product|created_at') IS NOT NULL"""
    for customer_id, product, is_before_cutoff in run_duckdb_query(
        dataset_dir, purchases_sql
    ):
        (history if is_before_cutoff else holdout)[customer_id].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(dict)
    for customer_id, rank, product in queries.recommend_products(
        spark, dataset_dir
    ).collect():
        assert product in buyer_counts and product not in history[customer_id]
        recommended[customer_id][product] = rank
    hits = baseline_hits = 0
    for customer_id, purchased in history.items():
        baseline = [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        assert sorted(recommended[customer_id].values()) == list(
            range(1, len(baseline) + 1)
        )
        hits += not holdout[customer_id].isdisjoint(recommended[customer_id])
        baseline_hits += not holdout[customer_id].isdisjoint(baseline)
    return hits, baseline_hits


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, data_root, scale):
    hits, baseline_hits = count_recommendation_hits(spark, f"{data_root}/{scale}")
    assert hits >= 1.15 * baseline_hits


def test_recommends_all_unpurchased_products_when_few_remain(spark, awkward_dir):
    hits, baseline_hits = count_recommendation_hits(spark, awkward_dir)
    assert hits == baseline_hits


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    dataset_dir = f"{data_root}/{scale}"
    order_dates_sql = """SELECT upper(trim(state)), created_at::DATE FROM shop_orders
              WHERE state IS NOT NULL AND created_at IS NOT NULL"""
    actual = Counter(run_duckdb_query(dataset_dir, order_dates_sql))
    forecast = {
        tuple(row[:2]): row[2]
        for row in queries.forecast_daily_orders(spark, dataset_dir).collect()
    }

    def get_date(offset: int):
        return FORECAST_CUTOFF + timedelta(offset)

    baseline = {
        (state, get_date(n)): actual[state, get_date(n % 7 - 7)]
        for state in {
            state for state, order_date in actual if order_date < FORECAST_CUTOFF
        }
        for n in range(31)
    }
    assert forecast.keys() == baseline.keys()
    errors = [
        sum((pred[key] - actual[key]) ** 2 for key in forecast)
        for pred in (forecast, baseline)
    ]
    assert errors[0] < 0.75 * errors[1]


@pytest.mark.parametrize("history_days", [1, 60, 800])
def test_forecast_matches_constant_demand(spark, history_days):
    days = (FORECAST_CUTOFF - timedelta(n) for n in range(1, history_days + 1))
    rows = [make_order(time=day.isoformat()) for day in days] * 20
    outliers = [make_order(time="1900-01-01", state="BB")] if history_days > 1 else []
    forecast = demand.forecast_orders(
        create_orders_df(spark, rows + outliers), FORECAST_CUTOFF
    )
    for row in forecast.collect():
        assert row.expected_orders == pytest.approx(
            20 if row.state == "AA" else 0, abs=0.1
        )


def test_forecast_is_stable_with_two_more_days_of_history(spark, large_shop):
    def forecast_total(history_days: int) -> float:
        history_start = start_of_day(FORECAST_CUTOFF - timedelta(history_days))
        orders = tables.orders(spark, large_shop).where(
            F.col("created_at") >= history_start
        )
        return (
            demand.forecast_orders(orders, FORECAST_CUTOFF).groupBy().sum().first()[0]
        )

    assert forecast_total(419) == pytest.approx(forecast_total(421), rel=0.005)


def test_forecast_is_bounded_with_sparse_history(spark, awkward_dir):
    rows = queries.forecast_daily_orders(spark, awkward_dir).collect()
    assert len(rows) == 3 * 31 and all(0 <= row.expected_orders < 100 for row in rows)


@pytest.mark.parametrize(
    "model",
    [loyalty.repeat_probabilities, recommendations.recommend, demand.forecast_orders],
)
def test_models_ignore_post_cutoff_orders_and_row_order(spark, data_dir, model):
    orders = tables.orders(spark, data_dir)
    shuffled_history = orders.where(
        F.col("created_at") < start_of_day(TRAINING_CUTOFF)
    ).repartition(5)
    assert_rows_equal(
        model(shuffled_history, TRAINING_CUTOFF), model(orders, TRAINING_CUTOFF)
    )


def test_calibration_matches_isotonic_regression(
    spark, data_dir, large_shop, awkward_dir
):
    for dataset_dir in (data_dir, large_shop, awkward_dir):
        counts = run_duckdb_query(
            dataset_dir,
            """SELECT fraud_check.score, count(*), count(*) FILTER (fraud_check.is_fraud)
               FROM (SELECT DISTINCT * EXCLUDE (file_month) FROM shop_payments)
               WHERE fraud_check.is_fraud IS NOT NULL AND fraud_check.score BETWEEN 0 AND 1
               GROUP BY 1 ORDER BY 1""",
        )
        cum_payments, cum_frauds = (
            np.cumsum([0, *(row[n] for row in counts)]) for n in (1, 2)
        )
        # Max-min formula: max over start <= n of min over end >= n of the interval's fraud rate.
        fitted = [
            max(
                min(
                    (cum_frauds[n + 1 :] - cum_frauds[start])
                    / (cum_payments[n + 1 :] - cum_payments[start])
                )
                for start in range(n + 1)
            )
            for n in range(len(counts))
        ]
        expected = [
            (*row, float(probability)) for row, probability in zip(counts, fitted)
        ]
        assert_rows_equal(calibrate_fraud_score(spark, dataset_dir), expected)


def test_injected_anomalies_rank_highest(spark):
    normal_orders = [
        make_order(f"usual{n}", f"P{n % 3}", customer=n % 5, state="AB"[n % 5 % 2])
        for n in range(300)
    ]
    anomalous_orders = {
        "price": make_order("price", "P0", price=20, customer=0, state="A"),
        "state": make_order("state", "P0", customer=0, state="B"),
        "time_of_day": make_order(
            "time_of_day", "P0", customer=0, state="A", time="2025-03-10T03:00"
        ),
    }
    blank_order = make_order("blank", None, None, None, None, None, None)
    orders = create_orders_df(
        spark,
        [*normal_orders, *anomalous_orders.values(), blank_order, make_order(None)],
    )
    scored = (
        anomalies.score_order_anomalies(orders, create_payments_df(spark, []))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in scored] == list(range(1, 305))
    assert {
        row.order_id: row.main_reason for row in scored if row.anomaly_score > 0
    } == {name: name for name in anomalous_orders}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_anomaly_scoring_does_not_shuffle_orders_per_feature(spark):
    orders = create_orders_df(
        spark, [make_order(f"o{n}", f"P{n % 3}", customer=n % 5) for n in range(3000)]
    )
    scored = []

    def score_orders() -> None:
        scored.extend(
            anomalies.score_order_anomalies(
                orders, create_payments_df(spark, [])
            ).collect()
        )

    assert 3000 <= count_shuffled_rows(spark, score_orders) < 6 * 3000
    assert [(row.anomaly_score, row.main_reason) for row in scored] == [
        (0, None)
    ] * 3000


def test_anomaly_scores_correlate_with_fraud(spark, large_shop):
    scores = queries.detect_unusual_orders(spark, large_shop).select(
        "order_id", "anomaly_score"
    )
    assert (
        compute_roc_auc(
            dict(scores.collect()), dict(run_duckdb_query(large_shop, FRAUD_LABELS_SQL))
        )
        >= 0.6
    )
