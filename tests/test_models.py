"""Tests for model quality on held-out data and for reproducibility."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import row_multiset, run_duckdb_sql, values
from tillhouse import open_star
from tillhouse.functions.dates import to_date_key
from tillhouse.models.forecast import forecast_store_sales
from tillhouse.models.segments import SEGMENTS
from tillhouse.plans import closing


def repartition_sales(star):
    return star.replacing(fact_sales=star.table("fact_sales").repartition(5))


@pytest.fixture(scope="module")
def star(spark, folders):
    return open_star(spark, folders["given"])


def test_clusters_are_compact_and_deterministic(spark, star):
    clusters_df = closing.cluster_customers(spark, star)
    data = np.array(
        values(clusters_df, "recency_days", "tickets", "sales", "cluster_id"),
        dtype=float,
    )
    features, cluster_ids = np.log1p(data[:, :3].clip(0)), data[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    assert row_multiset(
        closing.cluster_customers(spark, repartition_sales(star))
    ) == row_multiset(clusters_df)


def test_identical_customers_share_a_cluster(spark, rows):
    frames = rows.star(
        dim_customer=[{"customer_id": customer_id} for customer_id in range(3)],
        fact_sales=[
            {"customer_key": key, "total": -5, "ticket_id": None} for key in (1, 2, 3)
        ],
    )
    assert row_multiset(closing.cluster_customers(spark, frames), "cluster_id") == {
        0: 3
    }


def test_clustering_separates_customers_differing_by_one_cent(spark, rows):
    totals = ["100.00", "100.01", "90000"]
    frames = rows.star(
        dim_customer=[{"customer_id": customer_id} for customer_id in range(3)],
        fact_sales=[
            {"customer_key": key, "total": total} for key, total in enumerate(totals, 1)
        ],
    )
    assert (
        len(row_multiset(closing.cluster_customers(spark, frames), "cluster_id")) == 3
    )


def test_segment_model_beats_majority_baseline_without_label_leakage(spark, star):
    predictions = closing.predict_customer_segment(spark, star).collect()
    ((majority_label, _),) = Counter(
        row.segment for row in predictions if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.split == "test"]
    accuracy = np.mean([row.segment == row.predicted_segment for row in test_rows])
    assert len(test_rows) >= 100
    assert (
        accuracy >= np.mean([row.segment == majority_label for row in test_rows]) + 0.05
    )
    assert {row.predicted_segment for row in predictions} <= set(SEGMENTS)
    assert all(
        (row.split == "unlabelled") == (row.segment not in SEGMENTS)
        for row in predictions
    )

    relabelled_df = star.table("dim_customer").withColumn(
        "segment", expr("if(customer_id % 5 = 0, 'VIP', segment)")
    )
    rerun_df = closing.predict_customer_segment(
        spark, repartition_sales(star).replacing(dim_customer=relabelled_df)
    )
    assert dict(values(rerun_df, "customer_id", "predicted_segment")) == {
        row.customer_id: row.predicted_segment for row in predictions
    }


@pytest.mark.parametrize("customer_id, predicted", [(5, None), (6, "VIP")])
def test_segment_model_handles_zero_or_one_training_row(
    spark, rows, customer_id, predicted
):
    frames = rows.star(
        dim_customer=[
            {"customer_id": customer_id, "segment": "VIP"},
            {"segment": "vip"},
        ],
        fact_sales=[
            {"customer_key": 1, "date_key": 0, "ticket_id": None},
            {"customer_key": 2},
        ],
    )
    predictions_df = closing.predict_customer_segment(spark, frames)
    assert values(predictions_df, "predicted_segment") == [predicted, predicted]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, star, folders
):
    daily_sales_sql = """SELECT store_id, date_key, sum(total)::DOUBLE
        FROM fact_sales JOIN dim_store USING (store_key) GROUP BY ALL"""
    daily_sales = {
        (store, day): total
        for store, day, total in run_duckdb_sql(daily_sales_sql, folders["given"])[1]
    }
    forecasts = closing.forecast_store_sales(spark, star).collect()

    def predict_seasonal_naive(row):
        same_weekday = date(2025, 7, 28) + timedelta(row.date.weekday())
        return daily_sales.get((row.store_id, to_date_key(same_weekday)), 0)

    def sum_squared_errors(predict):
        return sum((float(row.actual) - predict(row)) ** 2 for row in forecasts)

    assert set(Counter(row.store_id for row in forecasts).values()) == {28}
    assert all(
        float(row.actual) == daily_sales.get((row.store_id, to_date_key(row.date)), 0)
        for row in forecasts
    )
    assert sum_squared_errors(lambda row: row.forecast) < min(
        sum_squared_errors(predict_seasonal_naive), sum_squared_errors(lambda row: 0)
    )

    training_star = star.replacing(
        fact_sales=star.table("fact_sales").filter("date_key <= 20250803")
    )
    rerun_df = closing.forecast_store_sales(spark, repartition_sales(training_star))
    assert row_multiset(rerun_df, "store_id", "date", "forecast") == Counter(
        (row.store_id, row.date, row.forecast) for row in forecasts
    )


def test_forecast_learns_weekly_seasonality(spark, rows):
    days = [date(2023, 1, 2) + timedelta(n) for n in range(728)]
    lines = [
        {"date_key": to_date_key(day), "total": 200 if day.weekday() == 5 else 100}
        for day in days
    ]
    frames = rows.star(dim_store=[{}], fact_sales=lines)
    forecast_df = forecast_store_sales(
        spark, frames, days[0], days[-1], horizon_days=7
    ).orderBy("date")
    assert values(forecast_df, "forecast") == pytest.approx(
        [100] * 5 + [200, 100], rel=0.06
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_models_handle_edge_case_and_empty_tables(spark, folders, tables):
    forecasts = values(closing.forecast_store_sales(spark, folders[tables]), "forecast")
    clusters = values(closing.cluster_customers(spark, folders[tables]), "cluster_id")
    labels = values(
        closing.predict_customer_segment(spark, folders[tables]), "predicted_segment"
    )
    assert all(0 <= forecast < np.inf for forecast in forecasts)
    assert set(clusters) <= {0, 1, 2, 3} and set(labels) <= set(SEGMENTS)
    assert bool(forecasts) == bool(clusters) == bool(labels) == (tables == "odd")
