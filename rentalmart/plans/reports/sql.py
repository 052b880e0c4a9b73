"""Reference DuckDB queries for the reports, run against views named after the operational tables."""

from rentalmart.plans.mart.sql import STAR_CTES

_MEASURES = "count(*) AS rentals, CAST(sum(fee) AS BIGINT) AS revenue"


def _rollup_sql(*hierarchy: str) -> str:
    columns = ", ".join(hierarchy)
    level = " + ".join(f"1 - grouping({column})" for column in hierarchy)
    return f"""
    WITH {STAR_CTES}
    SELECT CAST({level} AS INTEGER) AS level, {columns}, {_MEASURES}
    FROM fact GROUP BY ROLLUP ({columns}) HAVING count(*) > 0
    """


RENTALS_BY_PLACE = _rollup_sql("country", "city", "address")
RENTALS_BY_DATE = _rollup_sql("year", "month", "day")
RENTALS_BY_FILM = _rollup_sql("category", "title")

RENTALS_BY_STORE = (
    f"WITH {STAR_CTES} SELECT store_id, {_MEASURES} FROM fact GROUP BY store_id"
)

RENTALS_BY_ACTOR = f"""
WITH {STAR_CTES} SELECT actor, {_MEASURES} FROM fact JOIN cast_name USING (category, title) GROUP BY actor
"""

RENTALS_BY_DURATION = f"""
WITH {STAR_CTES} SELECT category, returned, fee // 500 AS billed_days, {_MEASURES} FROM fact GROUP BY ALL
"""

RENTALS_CUBE = f"""
WITH {STAR_CTES}
SELECT year, category, store_id, country, {_MEASURES}, count(DISTINCT rental_id) AS distinct_rentals
FROM fact GROUP BY CUBE (year, category, store_id, country) HAVING count(*) > 0
"""

FILTERED_DASHBOARD = f"""
WITH {STAR_CTES}
SELECT country, month, {_MEASURES}
FROM fact SEMI JOIN (SELECT * FROM cast_name WHERE contains(lower(actor), 'vel')) USING (category, title)
WHERE year = 2024 AND category IN ('Caper', 'Melodrama', 'Niños')
GROUP BY country, month
"""

_MONTHS = ", ".join(
    f"count(*) FILTER (month = {month}) AS m{month:02d}" for month in range(1, 13)
)

CATEGORY_BY_MONTH = f"""
WITH {STAR_CTES}
SELECT year, category, {_MONTHS}, count(*) AS total
FROM fact GROUP BY year, category
"""

CATEGORY_SHARES = f"""
WITH {STAR_CTES}, cell AS (SELECT country, category, {_MEASURES} FROM fact GROUP BY country, category)
SELECT *, revenue / sum(revenue) OVER (PARTITION BY country) AS share,
       share / (sum(revenue) OVER (PARTITION BY category) / sum(revenue) OVER ()) AS lift
FROM cell
"""

TOP_ACTORS = f"""
WITH {STAR_CTES}, earned AS (
    SELECT year, actor, {_MEASURES} FROM fact JOIN cast_name USING (category, title) GROUP BY year, actor
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, actor) AS INTEGER) AS position,
       actor, rentals, revenue
FROM earned QUALIFY position <= 10
"""

TOP_FILMS = f"""
WITH {STAR_CTES}, earned AS (
    SELECT store_id, year, title, {_MEASURES}
    FROM (SELECT DISTINCT rental_id, store_id, year, title, fee FROM fact) GROUP BY store_id, year, title
)
SELECT store_id, year,
       CAST(row_number() OVER (PARTITION BY store_id, year ORDER BY rentals DESC, revenue DESC, title) AS INTEGER)
           AS position,
       title, rentals, revenue
FROM earned QUALIFY position <= 5
"""

STORE_GROWTH = f"""
WITH {STAR_CTES}, calendar AS (
    SELECT CAST(n // 12 AS INTEGER) AS year, CAST(n % 12 + 1 AS INTEGER) AS month
    FROM (SELECT unnest(generate_series(min(year * 12 + month - 1), max(year * 12 + month - 1))) AS n FROM fact)
), earned AS (
    SELECT store_id, year, month, CAST(coalesce(sum(fee), 0) AS BIGINT) AS revenue
    FROM (SELECT DISTINCT store_id, year, month FROM staff, calendar) LEFT JOIN fact USING (store_id, year, month)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER w AS previous_month, lag(revenue, 12) OVER w AS previous_year,
       revenue / nullif(previous_month, 0) - 1 AS growth,
       CAST(sum(revenue) OVER (PARTITION BY store_id, year ORDER BY month) AS BIGINT) AS year_to_date
FROM earned WINDOW w AS (PARTITION BY store_id ORDER BY year, month)
"""

DAILY_TREND = f"""
WITH {STAR_CTES}, dated AS (SELECT make_date(year, month, day) AS rental_day, fee FROM fact), calendar AS (
    SELECT CAST(unnest(generate_series(min(rental_day), max(rental_day), INTERVAL 1 DAY)) AS DATE) AS rental_day
    FROM dated
), earned AS (
    SELECT rental_day, count(fee) AS rentals, CAST(coalesce(sum(fee), 0) AS BIGINT) AS revenue
    FROM calendar LEFT JOIN dated USING (rental_day) GROUP BY rental_day
)
SELECT *, CAST(sum(revenue) OVER (ORDER BY rental_day ROWS 6 PRECEDING) AS BIGINT) AS revenue_7d,
       CAST(sum(revenue) OVER (ORDER BY rental_day ROWS 27 PRECEDING) AS BIGINT) AS revenue_28d,
       CAST(sum(revenue) OVER (ORDER BY rental_day) AS BIGINT) AS running_revenue
FROM earned
"""

# Exact results used to validate the two approximate reports.
EXACT_CUSTOMERS_BY_STORE = """
SELECT 3 - grouping(store_id) - grouping(year) - grouping(month) AS level, store_id, year, month,
       count(*) AS rentals, count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(rental_date) AS year, month(rental_date) AS month FROM rental JOIN inventory USING (inventory_id))
WHERE year IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY ROLLUP (store_id, year, month) HAVING count(*) > 0
"""

SORTED_DURATIONS = f"""
WITH {STAR_CTES}
SELECT category, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000)) AS seconds
FROM rental JOIN inventory USING (inventory_id) JOIN listing USING (film_id)
WHERE return_date >= rental_date GROUP BY category
"""
