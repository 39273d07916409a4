"""Customer segmentation and repurchase propensity scoring."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, days_between
from starmart.learning.classifier import fit_classifier
from starmart.scratch import checkpoint
from starmart.sources.entities import customer_activity
from starmart.sources.erp import Erp

SCORING_DATE = date(2014, 7, 1)
HORIZON_DAYS = 180
RECENT_DAYS = (90, 180, 365)


def customer_segments(
    spark: SparkSession, source: str, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Segment customers with orders using k-means on standardized log recency, order count and revenue (RFM)."""
    customers = checkpoint(customer_activity(Erp.at(spark, source)))
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "order_count", "revenue")
    ]
    stats = customers.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled:
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn("features", array_to_vector(F.array(scaled)))
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def build_order_history_features(
    headers: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``repurchased`` label for customers who ordered before ``as_of_date``."""
    order_age = days_between("order_date", date_literal(as_of_date))
    prior_order_age = F.when(order_age > 0, order_age)
    histories = headers.groupBy("customer_id").agg(
        F.count(prior_order_age).alias("prior_orders"),
        F.min(prior_order_age).alias("recency_days"),
        F.max(prior_order_age).alias("known_days"),
        *[
            F.count_if(prior_order_age <= days).alias(f"orders_{days}d")
            for days in RECENT_DAYS
        ],
        F.bool_or(order_age.between(1 - horizon_days, 0)).alias("repurchased"),
    )
    log_features = {
        f"log_{name}": F.log1p(name)
        for name in histories.columns
        if name not in ("customer_id", "repurchased")
    }
    return histories.filter("prior_orders > 0").withColumns(log_features)


def customer_repurchase_scores(
    spark: SparkSession,
    source: str,
    day: date = SCORING_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each existing customer's probability of ordering again within the horizon.

    The model is trained on two snapshots whose labels were fully observed by ``day``: the latest such
    snapshot, and the latest one from the same time of year, which captures seasonality.
    """
    headers = Erp.at(spark, source).headers

    def build_snapshot(days_back: int, in_season: bool) -> DataFrame:
        histories = build_order_history_features(
            headers, day - timedelta(days_back), horizon_days
        )
        return histories.withColumn("in_season", F.lit(float(in_season)))

    horizon_years = -(-horizon_days // 365)
    train_df = build_snapshot(horizon_days, in_season=False).unionByName(
        build_snapshot(365 * horizon_years, in_season=True)
    )
    features = [
        "in_season",
        *(name for name in train_df.columns if name.startswith("log_")),
    ]
    scored = fit_classifier(train_df, "repurchased", features).score(
        build_snapshot(0, in_season=True)
    )
    return scored.select(
        "customer_id", "prior_orders", "recency_days", "repurchased", "probability"
    )
