"""DuckDB SQL equivalents of the mart jobs, run against views named after the operational tables."""

from rentalmart.plans.catalog.sql import MATRIX_FILMS
from rentalmart.plans.replication.sql import table_after_changes_sql

BILLED_DAYS = "CAST(greatest(1, (epoch_us(return_date) - epoch_us(rental_date)) // 86400000000) AS INTEGER)"
FEE = f"(500 * {BILLED_DAYS})"


def build_star_ctes(prefix: str = "", changed_tables: tuple[str, ...] = ()) -> str:
    """Build the `listing`, `film_cast`, `cast_name` and `fact` CTEs.

    References to the tables in `changed_tables` are prefixed with `prefix`.
    """
    rental, inventory, staff, customer = (
        prefix + table if table in changed_tables else table
        for table in ("rental", "inventory", "staff", "rental_customer")
    )
    return f"""
    listing AS (
        SELECT DISTINCT film_id, title, category
        FROM (SELECT film_id, title, unnest(categories) AS category FROM film)
        WHERE category IS NOT NULL
    ),
    film_cast AS (
        SELECT category, title,
               string_agg(first_name || ' ' || last_name, ', ' ORDER BY first_name, last_name) AS actors
        FROM listing JOIN film_actor USING (film_id)
        GROUP BY category, title
    ),
    cast_name AS (
        SELECT category, title, trim(unnest(string_split(actors, ',')), ' ') AS actor FROM film_cast
    ),
    fact AS (
        SELECT rental_id, category, title, actors, country, city.city, address.address, copy.store_id,
               CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month,
               CAST(day(rental_date) AS INTEGER) AS day, {FEE} AS fee, return_date IS NOT NULL AS returned
        FROM {rental}
        JOIN {inventory} AS copy USING (inventory_id)
        JOIN listing USING (film_id)
        JOIN film_cast USING (category, title)
        JOIN {customer} USING (customer_id)
        JOIN address USING (address_id)
        JOIN city USING (city_id)
        WHERE rental_date IS NOT NULL AND copy.store_id IN (SELECT store_id FROM {staff})
    )"""


STAR_CTES = build_star_ctes()

FACT_COLUMNS = (
    "rental_id, category, title, country, city, address, store_id, year, month, day"
)

RENTAL_FEES = (
    f"SELECT rental_id, {BILLED_DAYS} AS billed_days, {FEE} AS fee FROM rental"
)

SURROGATE_KEYS = "SELECT rental_id, row_number() OVER (ORDER BY rental_id) AS surrogate_key FROM rental"

PLACE_DIMENSION = """
SELECT row_number() OVER (ORDER BY country, city, address) AS place_key, *
FROM (SELECT DISTINCT country, city.city, address.address FROM address JOIN city USING (city_id))
"""

STORE_DIMENSION = "SELECT row_number() OVER (ORDER BY store_id) AS store_key, store_id FROM staff GROUP BY store_id"

FILM_DIMENSION = f"""
WITH {STAR_CTES}
SELECT row_number() OVER (ORDER BY category, title) AS film_key, category, actors, title FROM film_cast
"""

DATE_DIMENSION = """
SELECT row_number() OVER (ORDER BY d) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental WHERE rental_date IS NOT NULL)
"""

# fact_key is assigned in arbitrary order, so the next two queries omit it.
FACTS_WITHOUT_KEY = (
    f"WITH {STAR_CTES} SELECT {FACT_COLUMNS}, 1 AS rental_count, fee FROM fact"
)

ACTOR_FACTS_WITHOUT_KEY = f"""
WITH {STAR_CTES}
SELECT place_key, store_key, film_key, date_key, rental_id, category, actor, 1 AS rental_count, fee
FROM fact
JOIN cast_name USING (category, title)
JOIN ({PLACE_DIMENSION}) USING (country, city, address)
JOIN ({STORE_DIMENSION}) USING (store_id)
JOIN ({FILM_DIMENSION}) USING (category, title)
JOIN ({DATE_DIMENSION}) USING (year, month, day)
"""

# A load can produce only two kinds of violation: a cast with no non-null actor name and an out-of-range year.
MART_REPORT = f"""
WITH {STAR_CTES}, figures(table_name, row_count, total_fee, violations) AS (
    SELECT 'fact_rental', count(*), CAST(coalesce(sum(fee), 0) AS BIGINT), 0 FROM fact
    UNION ALL SELECT 'dim_place', count(*), NULL, 0 FROM ({PLACE_DIMENSION})
    UNION ALL SELECT 'dim_store', count(*), NULL, 0 FROM ({STORE_DIMENSION})
    UNION ALL SELECT 'dim_film', count(*), NULL, count(*) - count(actors) FROM film_cast
    UNION ALL SELECT 'dim_date', count(*), NULL, count(*) FILTER (year < 0 OR year > 10000) FROM ({DATE_DIMENSION})
)
SELECT table_name, row_count, nullif(row_count, 0) AS max_key, total_fee, violations,
       max(violations) OVER () = 0 AS published
FROM figures
"""

FLAT_EXTRACT = f"WITH {STAR_CTES} SELECT * EXCLUDE (returned) FROM fact"

_CDC_TABLES = ("rental", "inventory", "staff", "rental_customer")

FACTS_AFTER_CHANGES = f"""
WITH {", ".join(f"new_{table} AS ({table_after_changes_sql(table)})" for table in _CDC_TABLES)},
{build_star_ctes("new_", _CDC_TABLES)}
SELECT {FACT_COLUMNS}, fee FROM fact
"""

_CATALOG_OBJECT_STATS = f"""
SELECT table_name AS object_name, row_count, total_fee, published FROM ({MART_REPORT})
UNION ALL
SELECT 'fact_by_actor', count(*), CAST(coalesce(sum(fee), 0) AS BIGINT),
       (SELECT bool_and(published) FROM ({MART_REPORT}))
FROM (WITH {STAR_CTES} SELECT fee FROM fact JOIN cast_name USING (category, title))
UNION ALL SELECT 'search_films', count(*), NULL, true FROM ({MATRIX_FILMS})
"""

CATALOG_STATS = f"""
WITH new_rental AS ({table_after_changes_sql("rental")}), loaded AS (
    SELECT object_name, if(published, row_count, 0) AS row_count, if(published, total_fee, 0 * total_fee) AS total_fee
    FROM ({_CATALOG_OBJECT_STATS})
), later AS (WITH rental AS (SELECT * FROM new_rental) SELECT * FROM ({_CATALOG_OBJECT_STATS}))
SELECT 'loaded' AS phase, * FROM loaded
UNION ALL
SELECT 'reloaded', object_name, if(published, later.row_count, loaded.row_count),
       if(published, later.total_fee, loaded.total_fee)
FROM later JOIN loaded USING (object_name)
"""
