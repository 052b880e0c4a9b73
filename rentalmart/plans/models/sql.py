"""Reference queries for evaluating the models, in DuckDB SQL over views named after the operational tables."""

from rentalmart.plans.mart.sql import BILLED_DAYS

FILMS_RENTED = """
SELECT DISTINCT customer_id, film_id, rental_date < '2024-07-01' AS is_history
FROM rental JOIN rental_customer USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE rental_date IS NOT NULL
"""

FILMS_RENTED_BY_STORE = """
SELECT DISTINCT customer_id, film_id, inventory.store_id, categories
FROM rental JOIN rental_customer USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE rental_date < '2024-07-01'
"""

ACTUAL_DAILY_RENTALS = """
SELECT store_id, forecast_day, count(rental_id) AS actual
FROM (SELECT DISTINCT store_id, DATE '2024-12-04' + CAST(unnest(range(28)) AS INTEGER) AS forecast_day FROM staff)
LEFT JOIN (
    SELECT *, CAST(rental_date AS DATE) AS forecast_day FROM rental JOIN inventory USING (inventory_id)
) USING (store_id, forecast_day)
GROUP BY store_id, forecast_day
"""

MEAN_DAILY_RENTALS = """
SELECT store_id, count(*) / 364 AS rentals FROM rental JOIN inventory USING (inventory_id)
WHERE rental_date >= DATE '2024-12-04' - 364 AND rental_date < '2024-12-04' GROUP BY store_id
"""

LONG_RENTAL_LABELS = """
SELECT rental_id, return_date >= rental_date + INTERVAL 168 HOUR AS kept_long
FROM rental WHERE rental_date >= '2024-07-01'
"""

CUSTOMER_FEATURES = f"""
SELECT customer_id, date_diff('day', max(rental_date), (SELECT max(rental_date) FROM rental)) AS recency_days,
       count(*) AS rentals, avg({BILLED_DAYS}) AS mean_days
FROM rental SEMI JOIN rental_customer USING (customer_id) WHERE rental_date IS NOT NULL GROUP BY customer_id
"""
