"""Reference DuckDB queries for the inventory jobs, run against views named after the operational tables."""

COPY_AVAILABILITY = """
SELECT inventory_id, film_id, store_id, count(rental_id) AS open_rentals, count(rental_id) = 0 AS available
FROM inventory LEFT JOIN (SELECT * FROM rental WHERE return_date IS NULL) USING (inventory_id)
GROUP BY inventory_id, film_id, store_id
"""

AVAILABLE_COPIES = (
    f"SELECT inventory_id, film_id, store_id FROM ({COPY_AVAILABILITY}) WHERE available"
)

FILM_STOCK = f"""
SELECT film_id, store_id, title, count(*) AS copies, count(*) FILTER (available) AS available_copies,
       min(inventory_id) FILTER (available) AS first_available_id
FROM ({COPY_AVAILABILITY}) JOIN film USING (film_id) WHERE store_id IS NOT NULL GROUP BY film_id, store_id, title
"""

COPIES_OUT_PER_DAY = """
WITH calendar AS (
    SELECT CAST(unnest(generate_series(CAST(min(rental_date) AS DATE), CAST(max(rental_date) AS DATE), INTERVAL 1 DAY))
                AS DATE) AS stock_day
    FROM rental
), out_at_midnight AS (
    SELECT store_id, stock_day, count(DISTINCT inventory_id) AS n
    FROM rental JOIN inventory USING (inventory_id)
    JOIN calendar ON rental_date <= stock_day AND stock_day < coalesce(return_date, 'infinity')
    GROUP BY store_id, stock_day
)
SELECT store_id, stock_day, coalesce(n, 0) AS copies_out,
       (SELECT count(*) FROM inventory WHERE inventory.store_id = grid.store_id) AS copies
FROM (SELECT DISTINCT store_id, stock_day FROM staff, calendar) AS grid
LEFT JOIN out_at_midnight USING (store_id, stock_day)
"""

# Sums the intervals between consecutive start/end events during which at least one rental is active.
COPY_UTILIZATION = """
WITH held AS (
    SELECT inventory_id, greatest(rental_date, TIMESTAMP '2024-01-01') AS a,
           least(return_date, TIMESTAMP '2025-01-01') AS b
    FROM rental WHERE rental_date IS NOT NULL AND a < b
), moment AS (
    SELECT inventory_id, epoch_us(t) AS t, sum(step) AS step
    FROM (SELECT inventory_id, a AS t, 1 AS step FROM held UNION ALL SELECT inventory_id, b, -1 FROM held) GROUP BY ALL
), stretch AS (
    SELECT inventory_id, lead(t) OVER w - t AS us FROM moment
    WINDOW w AS (PARTITION BY inventory_id ORDER BY t) QUALIFY sum(step) OVER w > 0
)
SELECT *, out_us / (366 * 86400000000) AS utilization
FROM (
    SELECT inventory_id,
           (SELECT count(*) FROM rental AS r
            WHERE r.inventory_id = i.inventory_id AND year(rental_date) = 2024) AS rentals,
           (SELECT CAST(coalesce(sum(us), 0) AS BIGINT) FROM stretch AS s
            WHERE s.inventory_id = i.inventory_id) AS out_us
    FROM inventory AS i
)
"""

DOUBLE_BOOKINGS = """
WITH held AS (SELECT *, coalesce(return_date, 'infinity') AS held_to FROM rental WHERE rental_date < held_to)
SELECT a.rental_id AS first_rental_id, b.rental_id AS second_rental_id, inventory_id,
       greatest(a.rental_date, b.rental_date) AS overlap_from, least(a.return_date, b.return_date) AS overlap_to
FROM held AS a JOIN held AS b USING (inventory_id)
WHERE a.rental_id < b.rental_id AND a.rental_date < b.held_to AND b.rental_date < a.held_to
"""

OPEN_RENTAL_AGES = """
SELECT rental_id, customer_id, email, inventory.store_id,
       CAST((epoch_us(TIMESTAMP '2025-01-01') - epoch_us(rental_date)) // 86400000000 AS INTEGER) AS days_out,
       500 * CAST(greatest(days_out, 1) AS BIGINT) AS accrued_fee, accrued_fee - 500 AS unbilled_fee
FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN rental_customer USING (customer_id)
WHERE return_date IS NULL AND rental_date < '2025-01-01'
"""
