"""DuckDB reference queries for the streaming jobs' final results, over views named after the operational tables."""

from rentalmart.plans.access.sql import AUDITED_REQUESTS
from rentalmart.plans.mart.sql import FACT_COLUMNS, FEE, STAR_CTES
from rentalmart.plans.replication.sql import table_after_changes_sql, union_all
from rentalmart.sources.schemas import get_key_column

_REPLICAS = union_all(
    f"SELECT '{table}' AS table_name, {get_key_column(table)} AS row_id, * FROM ({table_after_changes_sql(table)})"
    for table in ("payment", "staff", "inventory")
)

REPLICA_ROWS = f"""
SELECT table_name, row_id, last_seq, customer_id, staff_id, rental_id, amount, payment_date, store_id, film_id, username
FROM ({_REPLICAS})
"""

# date_key is excluded because its value depends on when each day's first rental arrived.
FACTS_WITHOUT_DATE_KEY = f"WITH {STAR_CTES} SELECT {FACT_COLUMNS}, fee FROM fact"

DAILY_REVENUE = f"""
SELECT CAST(rental_date AS DATE) AS rental_day, count(*) AS rentals,
       count(*) FILTER (return_date IS NULL) AS open_rentals, CAST(sum({FEE}) AS BIGINT) AS revenue
FROM ({table_after_changes_sql("rental")}) WHERE rental_date IS NOT NULL GROUP BY rental_day
"""

STORE_STOCK = f"""
SELECT store_id, count(*) AS copies, count(is_out) AS copies_out, count(*) - count(is_out) AS available
FROM ({table_after_changes_sql("inventory")}) LEFT JOIN (
    SELECT DISTINCT inventory_id, true AS is_out FROM ({table_after_changes_sql("rental")}) WHERE return_date IS NULL
) USING (inventory_id)
WHERE store_id IS NOT NULL GROUP BY store_id
"""

HOURLY_DENIALS = f"""
SELECT username, date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(*) FILTER (NOT allowed) AS denied
FROM ({AUDITED_REQUESTS}) JOIN (SELECT DISTINCT seq, ts FROM desk_request) USING (seq)
GROUP BY username, hour_start HAVING denied > 0
"""
