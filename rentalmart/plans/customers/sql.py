"""DuckDB reference queries for the customer and staff jobs, run against views named after the operational tables."""

from rentalmart.plans.mart.sql import FEE

CITY_ADDRESSES = "SELECT * FROM address WHERE city_id = 300"

CUSTOMER_VALUE = f"""
SELECT *, rank() OVER (ORDER BY fees DESC) AS fee_rank
FROM (
    SELECT customer_id, count(rental_id) AS rentals, count(rental_id) FILTER (return_date IS NULL) AS open_rentals,
           min(rental_date) AS first_rental, max(rental_date) AS last_rental,
           CAST(coalesce(sum({FEE}) FILTER (rental_id IS NOT NULL), 0) AS BIGINT) AS fees
    FROM rental_customer LEFT JOIN rental USING (customer_id) GROUP BY customer_id
) JOIN (
    SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS paid
    FROM rental_customer LEFT JOIN payment USING (customer_id) GROUP BY customer_id
) USING (customer_id)
"""

COHORT_RETENTION = """
WITH visit AS (
    SELECT customer_id, rental_date,
           CAST(date_trunc('month', min(rental_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort
    FROM rental SEMI JOIN rental_customer USING (customer_id) WHERE rental_date IS NOT NULL
)
SELECT cohort, CAST(date_diff('month', cohort, rental_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention
FROM visit JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM visit GROUP BY cohort) USING (cohort)
GROUP BY cohort, months_since, cohort_size
"""

FILMS_RENTED_TOGETHER = """
WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS own_visits
    FROM (SELECT DISTINCT customer_id, rental_date, film_id FROM rental JOIN inventory USING (inventory_id))
    WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL AND film_id IS NOT NULL
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS visits,
       count(*) * (SELECT count(DISTINCT (customer_id, rental_date)) FROM taken) / (a.own_visits * b.own_visits) AS lift
FROM taken AS a JOIN taken AS b USING (customer_id, rental_date) WHERE a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.own_visits, b.own_visits HAVING count(*) > 1
"""

ACCOUNT_GROUPS = """
WITH RECURSIVE clue AS (
    SELECT customer_id, [lower(email)] AS parts FROM rental_customer WHERE email <> ''
    UNION ALL
    SELECT customer_id, [lower(first_name), lower(last_name), phone]
    FROM rental_customer JOIN address USING (address_id)
    WHERE first_name <> '' AND last_name <> '' AND phone <> ''
), link AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM clue AS a JOIN clue AS b USING (parts)
), reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM rental_customer
    UNION
    SELECT origin, other FROM reached JOIN link ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
"""

STAFF_TAKINGS = """
SELECT *, CAST(rank() OVER (PARTITION BY store_id, year, month ORDER BY takings DESC) AS INTEGER) AS store_rank
FROM (
    SELECT staff_id, CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
           store_id, count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS takings
    FROM payment JOIN staff USING (staff_id) WHERE payment_date IS NOT NULL GROUP BY ALL
)
"""
