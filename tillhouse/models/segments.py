"""Predict a segment for customers who have no valid one in the source system."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, datediff, expr, lit, when

from tillhouse.functions.calendar import day_attribute
from tillhouse.functions.dates import as_date
from tillhouse.models.layout import repartition_deterministically
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.measures import summarize
from tillhouse.schema import CUSTOMER
from tillhouse.scratch import materialized
from tillhouse.sources.star import Star
from tillhouse.sources.warehouse import Source, open_star

# The segments that the source system assigns.
SEGMENTS = ("VIP", "Premium", "Regular", "Nuevo")

# One in this many labelled customers is held out, so that accuracy can be measured.
_HOLDOUT_MODULUS = 5

# Tree models need no feature scaling. Null features are imputed as -1.
_FEATURES = (
    "lines",
    "tickets",
    "sales",
    "avg_ticket",
    "try_divide(lines, tickets)",
    "recency_days",
    "tenure_days",
    "tickets / (tenure_days + 30)",
    "lines / (tenure_days + 30)",
    "tickets / (tenure_days - recency_days + 30)",
    "lines / (tenure_days - recency_days + 30)",
)


def predict_customer_segment(
    spark: SparkSession, source: Source, as_of: date | datetime
) -> DataFrame:
    """Train on buying behaviour and predict a segment for every current customer with purchases.

    `split` is "unlabelled" where the segment is not one of `SEGMENTS`, "test" for held-out
    customers and otherwise "train". The random forest is fitted on the train split only, so the
    test split can be used for evaluation. Predictions are null if there are no training rows.
    """
    star = open_star(spark, source)
    labels_df = latest_per_key(
        star.current(CUSTOMER, "customer_id", "segment"),
        ["customer_id"],
        [CUSTOMER.key],
    )
    train_test_split = expr(
        f"if(customer_id % {_HOLDOUT_MODULUS} = 0, 'test', 'train')"
    )
    split = when(col("segment").isin(*SEGMENTS), train_test_split).otherwise(
        "unlabelled"
    )
    customers_df, stats = materialized(
        labels_df.join(
            build_customer_features(star, as_date(as_of)), "customer_id"
        ).withColumn("split", split),
        train=expr("count_if(split = 'train')"),
    )
    output_columns = ["customer_id", "segment", "split"]
    if not stats["train"]:
        return customers_df.selectExpr(
            *output_columns, "string(NULL) AS predicted_segment"
        )

    segments = lit(list(SEGMENTS))
    customers_df = customers_df.withColumn("features", array_to_vector("behaviour"))
    train_df = repartition_deterministically(
        customers_df.filter("split = 'train'"), stats["train"], "customer_id"
    )
    classifier = RandomForestClassifier(
        numTrees=20, maxDepth=6, minInstancesPerNode=2, seed=0
    )
    # Declaring the classes keeps all four in the model even if some have no training row.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(SEGMENTS)}}
    label = (array_position(segments, col("segment")) - 1).cast("double")
    model = classifier.fit(
        train_df.select("features", label.alias("label", metadata=label_metadata))
    )
    predicted_segment = segments[col("prediction").cast("int")].alias(
        "predicted_segment"
    )
    return model.transform(customers_df).select(*output_columns, predicted_segment)


def build_customer_features(star: Star, as_of: date) -> DataFrame:
    """Build a feature array for each customer.

    Counts and amounts use all sales lines. Recency and tenure use only those dated within the
    calendar and no later than `as_of`.
    """
    days_ago = datediff(lit(as_of), day_attribute("date"))
    age = when(star.calendar.contains(last=as_of), days_ago)
    sales_df = star.table("fact_sales").join(
        star.versions(CUSTOMER, "customer_id"), CUSTOMER.key
    )
    profiles_df = summarize(
        sales_df.withColumn("age", age),
        ["customer_id"],
        "lines",
        "tickets",
        "sales",
        "avg_ticket",
        recency_days=F.min("age"),
        tenure_days=F.max("age"),
    )
    features_sql = ", ".join(
        f"coalesce(double({feature}), -1)" for feature in _FEATURES
    )
    return profiles_df.selectExpr("customer_id", f"array({features_sql}) AS behaviour")
