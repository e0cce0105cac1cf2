"""Behavioural customer segmentation with k-means."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop

from tillhouse.models.layout import repartition_deterministically
from tillhouse.reports.customers import build_purchase_profiles
from tillhouse.scratch import materialized
from tillhouse.sources.warehouse import Source, open_star

_FEATURE_COLUMNS = ("recency_days", "tickets", "sales")


def cluster_customers(
    spark: SparkSession, source: Source, as_of: date | datetime, k: int = 4
) -> DataFrame:
    """Assign each customer with purchases to one of `k` clusters by recency, frequency and spend.

    Features are clipped at 0, log-transformed as ln(1 + x) and standardised, so that neither big
    spenders nor the currency scale dominate.
    """
    log_features = {
        name: expr(f"ln(1 + greatest(double({name}), 0))") for name in _FEATURE_COLUMNS
    }
    profiles_df, stats = materialized(
        build_purchase_profiles(open_star(spark, source), as_of),
        **{
            f"mean_{name}": F.round(avg(value), 9)
            for name, value in log_features.items()
        },
        **{
            f"spread_{name}": F.round(stddev_pop(value), 9)
            for name, value in log_features.items()
        },
    )
    scaled_features = [
        (
            (value - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
            if stats[f"spread_{name}"]
            else lit(0.0)
        )
        for name, value in log_features.items()
    ]
    points_df = profiles_df.withColumn("point", array(*scaled_features))
    return _with_cluster_id(points_df, k).select(*profiles_df.columns, "cluster_id")


def _with_cluster_id(points_df: DataFrame, k: int) -> DataFrame:
    """Fit k-means on all points and add `cluster_id`. Duplicates train as one count-weighted row."""
    weighted_df, metrics = materialized(points_df.groupBy("point").count())
    if metrics["rows"] < 2:
        # A single distinct point can only form one cluster, and MLlib fails on it.
        return points_df.withColumn("cluster_id", lit(0))
    features = array_to_vector("point")
    train_df = repartition_deterministically(
        weighted_df, metrics["rows"], "point"
    ).withColumn("features", features)
    kmeans = KMeans(k=k, weightCol="count", maxIter=100, tol=0.01, seed=0)
    model = kmeans.setPredictionCol("cluster_id").fit(train_df)
    return model.transform(points_df.withColumn("features", features))
