"""Test that packed joins match regular joins and respect the session's broadcast threshold."""

import random

import pytest
from pyspark.sql import functions as F

from rentalmart.operators.frames import create_small_df
from rentalmart.operators.joins import JoinSpec
from rentalmart.operators.key_sets import filter_by_any_key, exclude_keys
from rentalmart.operators.packed_joins import packed_join_chain, make_packed_join
from rentalmart.plans.mart import jobs, sql
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    count_rows_shuffled,
    settings,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
JOIN_KEYS = [None, -(2**63), 2**63 - 1, 2**33, *range(-70, 200)]


@pytest.fixture
def events(spark):
    return create_small_df(spark, enumerate(JOIN_KEYS * 2), "event bigint, key bigint")


@pytest.mark.parametrize("bits", [7, 15, 31])
def test_packed_join_preserves_duplicate_keys_nulls_and_boundary_values(
    spark, events, bits
):
    choice = random.Random(bits).choice
    bound = 2**bits
    domains = [
        JOIN_KEYS,
        [-bound, bound - 1, None],
        [bound, 0],
        [-bound - 1, 0],
        [True, False, None],
        ["", "Ñandú", None],
    ]
    lookup_rows = [
        *([choice(domain) for domain in domains] for _ in range(400)),
        *((key, *[None] * 5) for key in JOIN_KEYS[:4]),
    ]
    lookup_df = create_small_df(
        spark,
        lookup_rows,
        "key long, fits long, above long, below long, flag boolean, text string",
    )
    actual_df = make_packed_join(lookup_df, "key")(events)
    expected_df = events.join(lookup_df, "key")
    assert actual_df.dtypes == expected_df.dtypes and collect_multiset(
        actual_df
    ) == collect_multiset(expected_df)


def test_packed_join_with_empty_lookup_returns_no_rows(events):
    assert make_packed_join(events.withColumnRenamed("event", "value").limit(0), "key")(
        events
    ).isEmpty()


def test_sparse_wide_or_heavily_duplicated_lookups_fall_back_to_regular_join(
    spark, events
):
    dense_df = spark.range(1000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    sparse_df = dense_df.withColumn("key", F.col("key") * 64)
    wide_df = dense_df.withColumn("value", F.lit("x" * 100))
    assert (
        make_packed_join(spark.range(2000).withColumn("key", F.lit(1)), "key") is None
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        assert make_packed_join(dense_df, "key") is None
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert (
            make_packed_join(dense_df, "key")
            and not make_packed_join(sparse_df, "key")
            and not make_packed_join(wide_df, "key")
        )
        assert collect_multiset(
            packed_join_chain(events, [JoinSpec("key", sparse_df)])
        ) == collect_multiset(events.join(sparse_df, "key"))


@pytest.mark.parametrize("limit", ["10m", "100", "1", "-1"])
def test_exclude_keys_matches_anti_join_at_any_broadcast_threshold(
    spark, events, limit
):
    excluded_df = create_small_df(
        spark, [(key,) for key in JOIN_KEYS[:3] + JOIN_KEYS[::3]], "key bigint"
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        actual = collect_multiset(exclude_keys(events, excluded_df, "key"))
    assert actual == collect_multiset(
        events.join(excluded_df, "key", "left_anti").select(*events.columns)
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_filter_by_any_key_preserves_duplicates_and_never_matches_nulls(
    spark, events, limit
):
    df = events.union(events)
    keys = JOIN_KEYS[:3] + JOIN_KEYS[::3]
    event_ids = [None, 0, 1, 1, 4]
    keys_by_column = {
        "key": create_small_df(spark, zip(keys), "key long"),
        "event": create_small_df(spark, zip(event_ids), "event long"),
    }
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        actual = collect_multiset(filter_by_any_key(df, keys_by_column))
    assert actual == collect_multiset(
        df.filter(F.col("key").isin(keys) | F.col("event").isin(event_ids))
    )
    assert filter_by_any_key(df, {}).isEmpty()


def test_exclude_keys_above_broadcast_threshold_shuffles_only_bitmaps(spark):
    df = spark.range(50_000)
    excluded_df = spark.range(0, 50_000, 5)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        assert (
            count_rows_shuffled(
                spark, lambda: exclude_keys(df, excluded_df, "id").count()
            )
            < 2000
        )


def test_mart_refresh_with_packed_joins_matches_sql_on_dirty_data(
    spark, messy, location
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        assert_matches_sql(
            jobs.refresh_mart_from_changes(spark, messy, location),
            messy,
            sql.FACTS_AFTER_CHANGES,
        )
