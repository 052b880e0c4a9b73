"""Customer segmentation by rental recency, frequency and duration."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.pricing import billed_days
from rentalmart.sources.tables import Tables
from rentalmart.workspace import checkpoint, materialize

_FEATURE_COLUMNS = ["recency_days", "rentals", "mean_days"]

# K-means can produce an empty cluster, in which case it is retried with different initial centroids.
_MAX_FIT_ATTEMPTS = 10


def segment_customers(tables: Tables, num_segments: int) -> DataFrame:
    """Return the features and k-means `segment` of every customer with a dated rental.

    Features are log-transformed and scaled to unit variance so that no single account dominates.
    """
    features = materialize(_build_customer_features(tables))
    log_features = {name: F.log1p(name) for name in _FEATURE_COLUMNS}
    stddevs = features.agg(
        *(F.stddev_pop(expr).alias(name) for name, expr in log_features.items())
    ).first()
    if not any(stddevs):
        return features.withColumn("segment", F.lit(0))

    scaled = {
        f"scaled_{name}": expr / stddevs[name]
        for name, expr in log_features.items()
        if stddevs[name]
    }
    points = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        features.withColumns(scaled)
    )
    model = _fit_kmeans(checkpoint(points.groupBy("features").count()), num_segments)
    return model.transform(points).select(*features.columns, "segment")


def _build_customer_features(tables: Tables) -> DataFrame:
    dated_rentals = tables["rental"].dropna(subset=["rental_date"])
    last_day = F.max("rental_date").cast("date")
    customer_stats = dated_rentals.groupBy("customer_id").agg(
        last_day.alias("last_day"),
        F.count("*").alias("rentals"),
        F.avg(billed_days()).alias("mean_days"),
    )
    recency = F.datediff(dated_rentals.agg(last_day).scalar(), "last_day").alias(
        "recency_days"
    )
    matched_customers = customer_stats.join(
        tables["rental_customer"], "customer_id", "left_semi"
    )
    return matched_customers.select("customer_id", recency, "rentals", "mean_days")


def _fit_kmeans(distinct_points: DataFrame, num_segments: int) -> KMeansModel:
    expected_clusters = min(num_segments, distinct_points.count())
    for seed in range(_MAX_FIT_ATTEMPTS):
        init_mode = "k-means||" if seed == 0 else "random"
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            initMode=init_mode,
            seed=seed,
        )
        model = kmeans.setTol(0.01).setMaxIter(100).fit(distinct_points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    return model
