"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rentalmart import Tables, TableStore
from rentalmart.operators.skew import build_lookup_table
from rentalmart.plans.catalog import jobs as catalog
from rentalmart.plans.customers import jobs as customers
from rentalmart.plans.mart import jobs as mart
from rentalmart.plans.mart.facts import build_denormalized_facts
from rentalmart.plans.mart.star import Mart
from rentalmart.plans.reports import jobs as reports
from tests.helpers import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale Spark's AQE skew join thresholds down from hundreds of megabytes to kilobytes.
AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(("limit", "shuffles"), [("10m", 0), ("-1", 2)])
def test_fact_build_shuffles_rentals_at_most_twice_and_respects_broadcast_threshold(
    spark, messy, limit, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = get_executed_plan(build_denormalized_facts(Tables(spark, messy)))
    plan_above_rental_scan = plan.split("rental.parquet")[0]
    assert plan_above_rental_scan.count("Exchange") == shuffles
    assert ("Broadcast" in plan) == (shuffles == 0)


def test_lookup_predicate_is_pushed_down_to_scan(spark, messy):
    assert "EqualTo(city_id,300)" in get_executed_plan(
        customers.addresses_in_city(spark, messy)
    )


def test_report_prunes_unused_columns(spark, messy):
    plan = get_executed_plan(
        reports.rentals_by_store(spark, messy, where="year = 2024")
    )
    columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert not columns & {
        "rental_id",
        "address",
        "country",
        "first_name",
        "description",
        "last_update",
    }
    assert "Window" not in plan


def test_report_on_published_mart_prunes_partitions_and_unused_dimensions(
    spark, shop, location
):
    mart.refresh_mart(spark, shop, location)
    assert "dim_place" not in get_executed_plan(
        reports.rentals_by_store(spark, shop, location)
    )
    plan = get_executed_plan(
        reports.rentals_by_store(spark, shop, location, where="year = 2005")
    )
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2005", plan)


def test_fact_shuffle_excludes_text_columns_of_broadcast_dimensions(
    spark, shop, location
):
    mart.refresh_mart(spark, shop, location)
    draft = TableStore(spark, location).begin()
    text_columns = ("country", "city", "address")
    places = spark.range(20_000).select(
        F.col("id").alias("place_key"), *(F.uuid().alias(name) for name in text_columns)
    )
    draft.replace("dim_place", places)
    draft.replace(
        "fact_rental",
        places.select("place_key").crossJoin(
            draft.read("fact_rental").drop("place_key")
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan_above_fact_scan = get_executed_plan(Mart(draft).facts()).split(
            "/fact_rental/"
        )[0]
    _, pre_shuffle_plan = plan_above_fact_scan.split("Exchange hashpartitioning")
    assert "title#" not in pre_shuffle_plan


def build_skewed_key(num_keys: int):
    return F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % num_keys)


def test_lookup_table_join_uses_skew_join_on_hot_key(spark):
    events = spark.range(0, 40_000, numPartitions=8).withColumn(
        "key", build_skewed_key(1001)
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(
            events.join(build_lookup_table(events, ["key"], F.min("id")), "key", "left")
        )


def test_fact_build_uses_skew_joins_on_hot_customer_inventory_film_and_store_keys(
    spark, shop
):
    ids = spark.range(0, 40_000, numPartitions=8)
    source = Tables(spark, shop)
    timestamp = F.timestamp_seconds(F.col("id") * 9973).cast("timestamp_ntz")
    rental_columns = {
        "rental_id": F.col("id"),
        "inventory_id": build_skewed_key(39_999),
        "customer_id": build_skewed_key(39_997),
    }
    tables = source.replacing(
        rental=ids.withColumns(
            {**rental_columns, "rental_date": timestamp, "return_date": timestamp}
        ),
        inventory=ids.select("id", build_skewed_key(999), build_skewed_key(997)).toDF(
            "inventory_id", "film_id", "store_id"
        ),
        staff=ids.select(F.col("id").alias("store_id")),
        rental_customer=ids.select(
            F.col("id").alias("customer_id"), F.lit(1).alias("address_id")
        ),
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        skew_join_keys = re.findall(
            r"Join\(skew=true\) \[(\w+)#",
            get_final_plan(build_denormalized_facts(tables)),
        )
    assert {"customer_id", "inventory_id", "film_id", "store_id"} <= set(skew_join_keys)
