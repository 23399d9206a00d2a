"""Tests that evaluate the models on held-out activity."""

import numpy as np
import pytest

from cartlake import TableFolder
from cartlake.functions.events import is_before
from cartlake.gold import gold_customer_conversion_features
from cartlake.models import (
    customer_segments,
    gold_customer_outlook,
    predict_churn,
    predict_next_purchase,
)
from cartlake.models.forecasts import BACKTEST_CUTOFF, HORIZON_DAYS, Forecaster
from cartlake.models.segments import NUM_SEGMENTS, FEATURE_COLUMNS
from cartlake.sources.inputs import USER_EVENTS
from tests.support import assert_matches_sql, collect_sorted_tuples


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_outperforms_constant_baseline(spark, shop_tables):
    pdf = predict_churn(spark, str(shop_tables)).toPandas()
    assert pdf.churn_probability.between(0, 1).all()
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)
    recency_auc = compute_roc_auc(pdf.days_inactive, pdf.churned)
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) >= recency_auc - 0.03


def test_next_purchase_model_outperforms_constant_baseline(spark, shop_tables):
    pdf = predict_next_purchase(spark, str(shop_tables)).toPandas()
    assert pdf.next_purchase_days.between(0, HORIZON_DAYS).all()
    assert (
        (pdf.next_purchase_days - pdf.actual_days) ** 2
    ).mean() < pdf.actual_days.var(ddof=0)


def test_events_after_cutoff_do_not_leak_into_predictions(spark, shop_tables):
    def get_predictions(events_df):
        forecaster = Forecaster(events_df, BACKTEST_CUTOFF)
        predictions_df = forecaster.with_churn_probability(forecaster.customers)
        return dict(
            collect_sorted_tuples(predictions_df, "customer_id", "churn_probability")
        )

    events_df = TableFolder(spark, str(shop_tables)).read(USER_EVENTS)
    pre_cutoff_df = events_df.where(is_before(BACKTEST_CUTOFF))
    assert get_predictions(pre_cutoff_df) == pytest.approx(get_predictions(events_df))


def test_outlook_adds_both_predictions_to_every_customer(spark, odd_tables):
    outlook_df = gold_customer_outlook(spark, str(odd_tables))
    scored_df = outlook_df.where(
        "churn_probability BETWEEN 0 AND 1 AND next_purchase_days <= 30"
    )
    assert_matches_sql(scored_df, gold_customer_conversion_features, odd_tables)


@pytest.mark.parametrize("dataset", ["shop_tables", "odd_tables"])
def test_segmentation_converges_to_compact_clusters(request, spark, dataset):
    pdf = customer_segments(spark, str(request.getfixturevalue(dataset))).toPandas()
    log_features = np.log1p(pdf[list(FEATURE_COLUMNS)].to_numpy())
    segment_ids = pdf.segment_id.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segment_ids) == set(range(NUM_SEGMENTS))
    centroids = np.array(
        [
            points[segment_ids == segment_id].mean(axis=0)
            for segment_id in range(NUM_SEGMENTS)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert ((points - centroids[segment_ids]) ** 2).sum() <= 0.4 * (points**2).sum()
