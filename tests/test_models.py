"""Tests for the models on held-out rentals, against simple baselines, and on degenerate or sparse training data."""

import math
import shutil
from collections import Counter, defaultdict
from itertools import islice

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalmart import Tables
from rentalmart.plans.models import jobs, sql
from rentalmart.plans.models.long_rentals import long_rental_chances
from rentalmart.sources.schemas import SCHEMAS
from tests import datasets
from tests.datasets import parse_ts
from tests.helpers import query_duckdb, assert_matches_sql, rows, write_tables


def copy_tables_replacing_rentals(data_dir, output_dir, query):
    """Copy the tables to `output_dir`, replacing the rentals with the result of `query` on the original rentals."""
    for table in SCHEMAS.keys() - {"rental"}:
        shutil.copyfile(f"{data_dir}/{table}.parquet", output_dir / f"{table}.parquet")
    rentals = duckdb.read_parquet(f"{data_dir}/rental.parquet").query("rental", query)
    rentals.write_parquet(str(output_dir / "rental.parquet"))
    return str(output_dir)


def films_by_customer(data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, film, is_history in query_duckdb(data_dir, sql.FILMS_RENTED)[1]:
        (history if is_history else holdout)[customer].add(film)
    return history, holdout


def recommendations_by_customer(recommendations_df):
    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(rows(recommendations_df)):
        recommendations[customer].append(recommendation)
    return recommendations


@pytest.mark.parametrize("data", ["messy", "small_sample", "nothing"])
def test_recommends_ten_unseen_films_per_customer_or_all_eligible(
    spark, request, either_size, data
):
    data_dir = request.getfixturevalue(data)
    history, _ = films_by_customer(data_dir)
    recommendations = recommendations_by_customer(jobs.recommend_films(spark, data_dir))
    assert recommendations.keys() <= history.keys()
    for customer, seen in history.items():
        eligible = set().union(*history.values()) - seen
        ranks, films, scores = (
            [recommendation[n] for recommendation in recommendations[customer]]
            for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(eligible)) + 1))
        assert len(set(films) & eligible) == len(films)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_recommendations_match_brute_force_top_ten(spark, request, data):
    data_dir = request.getfixturevalue(data)
    group_film_counts = defaultdict(Counter)
    customer_group_counts = defaultdict(Counter)
    seen = defaultdict(set)
    for customer, film, store, categories in query_duckdb(
        data_dir, sql.FILMS_RENTED_BY_STORE
    )[1]:
        seen[customer].add(film)
        for group in [
            (),
            (store,),
            *((store, category) for category in set(categories or []) - {None}),
        ]:
            group_film_counts[group][film] += 1
            customer_group_counts[customer][group] += 1

    recommendations = recommendations_by_customer(jobs.recommend_films(spark, data_dir))
    for customer, group_counts in customer_group_counts.items():
        scores = defaultdict(float)
        for group, count in group_counts.items():
            weight = count / group_counts[()] / group_film_counts[group].total()
            for film in group_film_counts[group].keys() - seen[customer]:
                scores[film] = max(
                    scores[film], weight * group_film_counts[group][film]
                )
        top_ten = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:10]
        assert [
            (film, score) for _, film, score in recommendations[customer]
        ] == top_ten


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    history, holdout = films_by_customer(large_sample)
    recommendations = recommendations_by_customer(
        jobs.recommend_films(spark, large_sample)
    )
    customers_per_film = Counter(film for films in history.values() for film in films)
    popular_films = sorted(
        customers_per_film, key=lambda film: (-customers_per_film[film], film)
    )

    hits = sum(
        any(film in holdout[customer] for _, film, _ in recommendations[customer])
        for customer in history
    )
    baseline_hits = sum(
        any(
            film in holdout[customer]
            for film in islice((film for film in popular_films if film not in seen), 10)
        )
        for customer, seen in history.items()
    )
    assert hits > 1.2 * baseline_hits


def test_recommends_globally_popular_film_alongside_customer_category(spark, tmp_path):
    popular_film, noir_films = 99, range(1, 21)
    rentals = [
        (1, 1),
        *((2, film) for film in noir_films),
        *((customer, popular_film) for customer in range(3, 40)),
    ]
    tables = {
        "film": [
            {
                "film_id": n,
                "title": "",
                "categories": ["Caper" if n == popular_film else "Noir"],
            }
            for n in (*noir_films, popular_film)
        ],
        "inventory": datasets.make_records(
            "inventory",
            *((film, film, 1) for film in noir_films),
            (popular_film, popular_film, 2),
        ),
        "rental_customer": [{"customer_id": n} for n in range(40)],
        "rental": datasets.make_records(
            "rental",
            *((n, parse_ts("2024-01-01"), f, c) for n, (c, f) in enumerate(rentals)),
        ),
    }
    recommendations = recommendations_by_customer(
        jobs.recommend_films(spark, write_tables(tmp_path, tables))
    )
    assert [film for _, film, _ in recommendations[1]] == [popular_film, *range(2, 11)]


def test_forecast_beats_store_mean_baseline_and_predicts_closure_day(
    spark, large_sample
):
    forecast = jobs.forecast_store_rentals(spark, large_sample)
    store_means = defaultdict(
        float, query_duckdb(large_sample, sql.MEAN_DAILY_RENTALS)[1]
    )
    result = rows(forecast)
    squared_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in result)
    assert squared_error <= 0.7 * sum(
        (actual - store_means[store]) ** 2 for store, _, actual, _ in result
    )
    assert all(
        predicted <= 0.05 * store_means[store]
        for store, day, _, predicted in result
        if day.day == 25
    )


@pytest.mark.parametrize("data", ["messy", "small_sample", "shop", "nothing"])
def test_forecast_is_in_range_for_every_store_and_day(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecast = jobs.forecast_store_rentals(spark, data_dir)
    assert_matches_sql(forecast.drop("forecast"), data_dir, sql.ACTUAL_DAILY_RENTALS)
    assert all(0 <= row.forecast < 100 for row in forecast.collect())


def test_forecast_is_robust_to_outlier_day(spark, sample, tmp_path):
    outlier_query = """
        FROM rental UNION ALL
        SELECT * REPLACE (-rental_id AS rental_id, TIMESTAMP '2023-12-12' AS rental_date) FROM rental
    """
    baseline, with_outlier = (
        sum(
            row.forecast
            for row in jobs.forecast_store_rentals(spark, data_dir).collect()
        )
        for data_dir in (
            sample,
            copy_tables_replacing_rentals(sample, tmp_path, outlier_query),
        )
    )
    assert with_outlier == pytest.approx(baseline, rel=0.1)


@pytest.mark.parametrize("start", ["2005-05-25", "2005-06-03"])
def test_forecast_is_bounded_with_short_history(spark, shop, start):
    assert all(
        0 <= row.forecast <= 3
        for row in jobs.forecast_store_rentals(spark, shop, start).collect()
    )


def test_forecast_is_positive_with_six_year_old_history(spark, shop):
    forecast = jobs.forecast_store_rentals(spark, shop, "2011-08-01", days=1)
    assert [row.forecast > 0 for row in forecast.collect()] == [True, True]


def test_probabilities_are_invariant_to_category_order(spark, small_sample):
    tables = Tables(spark, small_sample)
    reordered = tables.replacing(
        film=tables["film"].withColumn("categories", F.reverse("categories"))
    )
    expected, actual = (
        dict(rows(long_rental_chances(t, "2024-07-01").drop("kept_long")))
        for t in (tables, reordered)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_long_rental_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = jobs.predict_long_rentals(spark, sample).dropna().toPandas()
    is_long = predictions["kept_long"].to_numpy(bool)
    ranks = predictions["probability"].rank().to_numpy()
    area_under_curve = (ranks[is_long].mean() - (is_long.sum() + 1) / 2) / (
        ~is_long
    ).sum()
    assert area_under_curve >= 0.75
    assert predictions["probability"].mean() == pytest.approx(is_long.mean(), abs=0.03)


@pytest.mark.parametrize("data", ["messy", "nothing"])
def test_every_holdout_rental_gets_a_probability(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = jobs.predict_long_rentals(spark, data_dir)
    assert_matches_sql(
        predictions.drop("probability"), data_dir, sql.LONG_RENTAL_LABELS
    )
    assert all(0 <= row.probability <= 1 for row in predictions.collect())


@pytest.mark.parametrize(
    ("start", "count"), [("2005-01-01", 8), ("2005-06-01", 5), ("2005-07-01", 1)]
)
def test_predicts_probabilities_when_training_data_lacks_a_class(
    spark, shop, start, count
):
    assert (
        jobs.predict_long_rentals(spark, shop, start)
        .where("probability BETWEEN 0 AND 1")
        .count()
        == count
    )


@pytest.mark.parametrize(
    ("job", "query", "hindsight"),
    [
        (jobs.recommend_films, "FROM rental WHERE rental_date < '2024-07-01'", []),
        (
            jobs.forecast_store_rentals,
            "FROM rental WHERE rental_date < '2024-12-04'",
            ["actual"],
        ),
        (
            jobs.predict_long_rentals,
            "SELECT * REPLACE (if(rental_date < '2024-07-01', return_date, NULL) AS return_date,"
            " rental_date AS last_update) FROM rental",
            ["kept_long"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_sample, tmp_path, job, query, hindsight
):
    with_future, without_future = (
        sorted(rows(job(spark, data_dir).drop(*hindsight)))
        for data_dir in (
            small_sample,
            copy_tables_replacing_rentals(small_sample, tmp_path, query),
        )
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in without_future]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future], rel=1e-9
    )


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_segments_are_compact_and_non_empty(spark, request, data):
    data_dir = request.getfixturevalue(data)
    segmented = jobs.customer_segments(spark, data_dir)
    assert_matches_sql(segmented.drop("segment"), data_dir, sql.CUSTOMER_FEATURES)

    matrix = np.array(rows(segmented.drop("customer_id")))
    log_features = np.log1p(matrix[:, :3])
    segments = matrix[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5])
def test_few_distinct_points_each_get_their_own_segment(
    spark, tmp_path, distinct_points
):
    days = [
        day
        for day in range(1, distinct_points + 1)
        for _ in range(200 if day == 1 else 1)
    ]
    tables = {
        "rental_customer": [{"customer_id": n} for n in range(len(days))],
        "rental": datasets.make_records(
            "rental",
            *((n, parse_ts(f"2024-01-0{day}"), 1, n) for n, day in enumerate(days)),
        ),
    }
    segments = rows(
        jobs.customer_segments(spark, write_tables(tmp_path, tables)).select("segment")
    )
    assert (len(segments), len(set(segments))) == (len(days), distinct_points)
