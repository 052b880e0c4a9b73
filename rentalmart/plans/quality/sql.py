"""The data quality checks in DuckDB SQL, over views named after the operational tables."""

from rentalmart.plans.mart.sql import FEE, STAR_CTES
from rentalmart.plans.quality import rules
from rentalmart.plans.replication.sql import union_all
from rentalmart.sources.schemas import get_key_column

ALL_CUSTOMERS = "SELECT * FROM rental_customer"

MISSING_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {get_key_column(table)} AS row_id
        FROM {table} WHERE {column} IS NULL"""
    for table, columns in rules.REQUIRED_COLUMNS.items()
    for column in columns
)

DUPLICATE_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, min({get_key_column(table)}) AS first_id, max({get_key_column(table)}) AS last_id,
               count(*) AS row_count
        FROM {table} AS t WHERE {" AND ".join(f"{part} IS NOT NULL" for part in key)}
        GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for table, key in {
        "address": ["city_id", "address"],
        "film": ["title"],
        "rental_customer": [
            "store_id",
            "lower(first_name)",
            "lower(last_name)",
            "lower(email)",
        ],
        "rental": ["rental_date", "inventory_id", "customer_id"],
    }.items()
)

PREDICATE_VIOLATIONS = """
SELECT 'year_range' AS rule_name, 'film' AS table_name, film_id AS row_id
FROM film WHERE release_year < 0 OR release_year > 10000
UNION ALL SELECT 'active_range', 'rental_customer', customer_id FROM rental_customer WHERE active NOT IN (0, 1)
UNION ALL SELECT 'return_order', 'rental', rental_id FROM rental WHERE return_date < rental_date
UNION ALL SELECT 'amount_sign', 'payment', payment_id FROM payment WHERE amount < 0
"""

FOREIGN_KEY_VIOLATIONS = union_all(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
        FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, parents in rules.FOREIGN_KEYS.items()
    for column, parent in parents.items()
)

DROPPED_RENTALS = f"""
WITH {STAR_CTES}
SELECT rental_id,
       CASE WHEN rental_date IS NULL THEN 'no_date'
            WHEN i.inventory_id IS NULL THEN 'no_copy'
            WHEN f.film_id IS NULL THEN 'no_film'
            WHEN NOT EXISTS (FROM staff WHERE staff.store_id = i.store_id) THEN 'no_store'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN a.address_id IS NULL THEN 'no_address'
            WHEN NOT EXISTS (FROM city WHERE city.city_id = a.city_id) THEN 'no_city'
            WHEN f.film_id NOT IN (SELECT film_id FROM listing) THEN 'no_category'
            ELSE 'no_cast' END AS reason,
       {FEE} AS fee
FROM rental AS r
LEFT JOIN inventory AS i ON i.inventory_id = r.inventory_id
LEFT JOIN film AS f ON f.film_id = i.film_id
LEFT JOIN rental_customer AS c ON c.customer_id = r.customer_id
LEFT JOIN address AS a ON a.address_id = c.address_id
WHERE rental_id NOT IN (SELECT rental_id FROM fact)
"""

MONTHLY_RECONCILIATION = f"""
WITH {STAR_CTES}, counted AS (
    SELECT CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month,
           {FEE} AS fee, coalesce(facts, 0) AS n
    FROM rental LEFT JOIN (SELECT rental_id, count(*) AS facts FROM fact GROUP BY rental_id) USING (rental_id)
)
SELECT year, month, count(*) AS source_rentals, CAST(sum(fee) AS BIGINT) AS source_fee,
       count(*) FILTER (n = 0) AS dropped_rentals, CAST(sum(if(n = 0, fee, 0)) AS BIGINT) AS dropped_fee,
       CAST(sum(if(n > 1, n - 1, 0)) AS BIGINT) AS extra_rows,
       CAST(sum(if(n > 1, n - 1, 0) * fee) AS BIGINT) AS extra_fee,
       CAST(sum(n) AS BIGINT) AS fact_rows, CAST(sum(n * fee) AS BIGINT) AS fact_fee
FROM counted GROUP BY year, month
"""

PAYMENT_DISCREPANCIES = """
SELECT * FROM (
    SELECT coalesce(r.rental_id, p.rental_id) AS rental_id,
           CASE WHEN count(r.rental_id) = 0 THEN 'no_rental'
                WHEN count(payment_id) = 0 THEN 'unpaid'
                WHEN count(payment_id) > 1 THEN 'several'
                WHEN bool_or(p.customer_id IS DISTINCT FROM r.customer_id OR p.staff_id IS DISTINCT FROM r.staff_id
                             OR payment_date IS DISTINCT FROM rental_date) THEN 'mismatch' END AS problem,
           count(payment_id) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS paid
    FROM rental AS r FULL JOIN payment AS p ON p.rental_id = r.rental_id GROUP BY 1
) WHERE problem IS NOT NULL
"""
