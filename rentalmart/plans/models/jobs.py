"""Entry points for the models. Each returns its predictions alongside the actual outcomes, where known."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentalmart.plans.models.forecast import forecast_rentals
from rentalmart.plans.models.long_rentals import long_rental_chances
from rentalmart.plans.models.recommendations import recommend
from rentalmart.plans.models.segments import segment_customers
from rentalmart.sources.tables import Tables


def recommend_films(
    spark: SparkSession, data_dir: str, before: str = "2024-07-01", count: int = 10
) -> DataFrame:
    """Recommend `count` films each customer hasn't rented, based on rentals earlier than the `before` date."""
    return recommend(Tables(spark, data_dir), before, count)


def forecast_store_rentals(
    spark: SparkSession, data_dir: str, start: str = "2024-12-04", days: int = 28
) -> DataFrame:
    """Forecast each store's daily rentals for `days` days from `start`, training on earlier days."""
    return forecast_rentals(Tables(spark, data_dir), date.fromisoformat(start), days)


def predict_long_rentals(
    spark: SparkSession, data_dir: str, start: str = "2024-07-01"
) -> DataFrame:
    """Predict the probability that each rental from `start` on lasts a week or more, using only checkout-time data."""
    return long_rental_chances(Tables(spark, data_dir), start)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers with rentals into `segments` groups by recency, frequency and rental duration."""
    return segment_customers(Tables(spark, data_dir), segments)
