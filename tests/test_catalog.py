"""Tests for title search, sort order and frequent search terms."""

import pytest

from rentalmart.plans.catalog import jobs, sql
from tests import datasets
from tests.helpers import query_duckdb, rows, write_tables

SEARCH_CASES = [
    ("matrix", [1, 4, 5]),
    ("M_TRIX", [1, 4, 5]),
    ("m\\atrix", [1, 4, 5]),
    ("mátrix", []),
    ("100\\%", [4]),
    ("100\\", [4]),
    ("t%y", [2, 2]),
    # Synthetic input that resembles an SQL injection.
    ("x') OR 1 = 1 --", []),
    *((match_all_pattern, [1, 2, 2, 3, 4, 5]) for match_all_pattern in (None, "", "%")),
]


@pytest.mark.parametrize(("fragment", "film_ids"), SEARCH_CASES)
def test_python_and_sql_search_return_same_films(spark, shop, fragment, film_ids):
    for result_df in (
        jobs.search_films(spark, shop, fragment),
        jobs.search_films_sql(spark, shop, [fragment]),
    ):
        assert sorted(row.film_id for row in result_df.collect()) == film_ids


@pytest.mark.parametrize("job", [jobs.search_films, jobs.search_films_all])
def test_sorts_results_by_code_point(spark, messy, either_size, job):
    titles = [row.title for row in job(spark, messy).collect()]
    assert titles == sorted(titles) and len(set(titles)) > 1


def test_sorts_titles_by_spanish_collation(spark, tmp_path, either_size):
    sorted_titles = [
        " z",
        "¿z",
        "10",
        "9",
        "a b",
        "ab",
        "arbol",
        "Arbol",
        "árbol",
        "Árbol",
        "cha",
        "cza",
        "lla",
        "lza",
        "nz",
        "ña",
        "oa",
        "oa",
        "zz",
        "Жэл",
    ]
    films = [
        {"film_id": 100 - n if title != "oa" else n, "title": title}
        for n, title in enumerate(sorted_titles)
    ]
    data_dir = write_tables(tmp_path, {"film": films[::-1]})
    expected = [
        (film["film_id"], film["title"], position)
        for position, film in enumerate(films, 1)
    ]
    assert (
        rows(jobs.catalog_spanish_order(spark, data_dir).orderBy("position"))
        == expected
    )
    assert [
        row.title
        for row in jobs.search_films_all(spark, data_dir, collation="es").collect()
    ] == sorted_titles


@pytest.fixture
def long_tail(tmp_path):
    """Write search requests with more distinct terms than the sketch has counters."""
    fragments = (
        [f"rare {n}" for n in range(19_000)]
        + ["Top "] * 701
        + ["just in"] * 200
        + ["just out"] * 99
    )
    search_requests = datasets.requests(
        *({"kind": "search", "fragment": fragment} for fragment in fragments)
    )
    return write_tables(
        tmp_path, {"desk_request": search_requests + search_requests[-99:] * 3}
    )


@pytest.mark.parametrize("data", ["messy", "large_sample", "long_tail", "nothing"])
def test_finds_all_frequent_searches_within_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = dict(query_duckdb(data_dir, sql.EXACT_SEARCH_COUNTS)[1])
    estimated_counts = dict(rows(jobs.approx_frequent_searches(spark, data_dir)))
    threshold = sum(exact_counts.values()) / 100
    assert {
        term for term, count in exact_counts.items() if count >= threshold
    } <= estimated_counts.keys()
    assert all(
        exact_counts[term] >= threshold / 2 >= abs(exact_counts[term] - count)
        for term, count in estimated_counts.items()
    )
