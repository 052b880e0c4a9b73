"""Test reports on a published mart, report filters and approximate aggregates."""

from bisect import bisect_left, bisect_right

import pytest

from rentalmart.plans.mart.jobs import refresh_mart
from rentalmart.plans.reports import jobs, sql
from tests.helpers import query_duckdb, rows


@pytest.fixture(scope="module")
def messy_mart(spark, messy, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("mart"))
    refresh_mart(spark, messy, location)
    return location


def test_missing_mart_raises_file_not_found(spark, shop, location):
    with pytest.raises(FileNotFoundError, match="No mart"):
        jobs.rentals_by_store(spark, shop, mart=location)


def test_rental_counts_once_when_filtered_by_second_category(spark, shop):
    assert rows(jobs.top_films_by_store(spark, shop, where="category = 'Drama'")) == [
        (2, 2005, 1, "Two Ways", 1, 1500)
    ]
    assert set(
        rows(
            jobs.rentals_cube(spark, shop, where="category = 'Drama'").select(
                "distinct_rentals"
            )
        )
    ) == {(1,)}


def test_fact_counts_once_when_multiple_actors_match(spark, shop):
    filtered_df = jobs.dashboard_filtered(
        spark, shop, where="store_id = 1", actor="AL ", by=["title"]
    )
    assert rows(filtered_df) == [("Iron Matrix", 3, 1500)]
    assert rows(
        jobs.dashboard_filtered(spark, shop, where=None, actor=None, by=["year"])
    ) == [(2005, 7, 27_500)]


@pytest.mark.parametrize("data", ["messy", "large_sample", "nothing"])
def test_approx_distinct_customers_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        row[:-1]: row[-1]
        for row in query_duckdb(data_dir, sql.EXACT_CUSTOMERS_BY_STORE)[1]
    }
    estimated = {
        row[:-1]: row[-1]
        for row in rows(jobs.approx_customers_by_store(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=3)


@pytest.mark.parametrize("data", ["messy", "large_sample", "nothing"])
def test_approx_duration_quantile_rank_error_is_within_half_a_percent(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    durations = dict(query_duckdb(data_dir, sql.SORTED_DURATIONS)[1])
    estimated = rows(jobs.approx_duration_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (category, len(seconds)) for category, seconds in durations.items()
    }
    for category, count, *quantiles in estimated:
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations[category], seconds) + 1
            max_rank = bisect_right(durations[category], seconds)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
