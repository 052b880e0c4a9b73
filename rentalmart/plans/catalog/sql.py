"""DuckDB reference queries for the catalog jobs, run against views named after the operational tables."""

FULL_CATALOG = """
SELECT film_id, title, description, release_year, category
FROM film LEFT JOIN (
    SELECT DISTINCT * FROM (SELECT film_id, unnest(categories) AS category FROM film) WHERE category IS NOT NULL
) USING (film_id)
ORDER BY title
"""

MATRIX_FILMS = f"SELECT * FROM ({FULL_CATALOG}) WHERE contains(lower(title), 'matrix') ORDER BY title"

_TITLE_MATCH_CONDITION = r"lower(title) LIKE '%' || lower(fragment) || '%' ESCAPE '\'"

SAMPLE_SEARCHES = rf"""
SELECT * FROM (VALUES ('matrix'), ('m_trix'), ('100%'), ('100\%'), ('''s ')) AS asked(fragment)
JOIN ({FULL_CATALOG}) ON {_TITLE_MATCH_CONDITION}
"""

SEARCH_RESULTS = f"""
WITH asked AS (SELECT DISTINCT seq, coalesce(fragment, '') AS fragment FROM desk_request WHERE kind = 'search')
SELECT seq, films, first_film_id
FROM asked JOIN (
    SELECT fragment, count(film_id) AS films, first(film_id ORDER BY title, film_id) AS first_film_id
    FROM (SELECT DISTINCT fragment FROM asked) LEFT JOIN film ON {_TITLE_MATCH_CONDITION} GROUP BY fragment
) USING (fragment)
"""


def _trigrams(expr: str) -> str:
    return (
        f"list_distinct([substr({expr}, i, 3) FOR i IN range(1, length({expr}) - 1)])"
    )


SIMILAR_TITLES = f"""
WITH term_gram AS (
    SELECT term, len({_trigrams("term")}) AS term_size, unnest({_trigrams("term")}) AS gram
    FROM (SELECT DISTINCT lower(fragment) AS term FROM desk_request WHERE kind = 'search')
), title_gram AS (
    SELECT film_id, len({_trigrams("lower(title)")}) AS title_size, unnest({_trigrams("lower(title)")}) AS gram
    FROM film
)
SELECT term, film_id, count(*) / (term_size + title_size - count(*)) AS similarity
FROM term_gram JOIN title_gram USING (gram)
GROUP BY term, film_id, term_size, title_size HAVING similarity >= 0.6
"""

# Exact counts used to validate the approximate frequent-search results.
EXACT_SEARCH_COUNTS = """
SELECT trim(lower(fragment), ' ') AS term, count(DISTINCT seq) AS searches
FROM desk_request WHERE kind = 'search' AND term <> '' GROUP BY term
"""
