"""DuckDB SQL equivalents of the rental desk plans, run against views named after the operational tables."""

from rentalmart.plans.mart.sql import STAR_CTES, build_star_ctes


def _max_id_sql(table: str, key: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {table})"


def _capitalize_sql(column: str) -> str:
    tokens_sql = rf"regexp_extract_all({column}, '[\pL\p{{Nd}}]+|[^\pL\p{{Nd}}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens_sql}], '')"


_RENT = """
    rent AS (
        SELECT DISTINCT seq, ts, inventory_id, customer_id, staff_id, amount,
               coalesce(inventory_id IN (SELECT inventory_id FROM inventory)
                        AND customer_id IN (SELECT customer_id FROM rental_customer)
                        AND staff_id IN (SELECT staff_id FROM staff), false) AS known
        FROM desk_request WHERE kind = 'rent'
    )"""

_ACCEPTED_RENTS = f"""{_RENT},
    accepted AS (
        SELECT *, row_number() OVER (ORDER BY seq) AS n
        FROM (
            SELECT * FROM rent ANTI JOIN (SELECT * FROM rental WHERE return_date IS NULL) USING (inventory_id)
            WHERE known QUALIFY seq = min(seq) OVER (PARTITION BY inventory_id)
        )
    )"""

RENT_OUTCOMES = f"""
WITH {_ACCEPTED_RENTS}, decided AS (
    SELECT r.seq, r.inventory_id,
           CASE WHEN EXISTS (FROM rental AS o WHERE o.inventory_id = r.inventory_id AND o.return_date IS NULL)
                  OR EXISTS (FROM accepted AS e WHERE e.inventory_id = r.inventory_id AND e.seq < r.seq)
                THEN 'UNAVAILABLE' WHEN r.known THEN 'REGISTERED' ELSE 'REJECTED' END AS status,
           {_max_id_sql("rental", "rental_id")} + n AS rental_id
    FROM rent AS r LEFT JOIN accepted USING (seq)
)
SELECT *, CASE status WHEN 'UNAVAILABLE' THEN 'This copy is out at the moment.'
                      WHEN 'REJECTED' THEN 'The copy, the customer or the staff member is unknown.'
                      ELSE 'Rental ' || rental_id || ' is registered.' END AS message
FROM decided
"""

NEW_RENTALS_WITH_PAYMENTS = f"""
WITH {_ACCEPTED_RENTS}
SELECT {_max_id_sql("rental", "rental_id")} + n AS rental_id, ts AS rental_date, inventory_id, customer_id, staff_id,
       CAST(NULL AS TIMESTAMP) AS return_date, ts AS last_update,
       {_max_id_sql("payment", "payment_id")} + n AS payment_id, amount, ts AS payment_date
FROM accepted
"""

_RETURNS_BY_ID = """
    by_id AS (SELECT DISTINCT seq, ts, rental_id FROM desk_request WHERE kind = 'return' AND rent_seq IS NULL),
    first_by_id AS (
        SELECT rental_id, min(seq) AS back_seq, arg_min(ts, seq) AS back_ts FROM by_id GROUP BY rental_id
    )"""

RETURN_OUTCOMES = f"""
WITH {_RETURNS_BY_ID}, decided AS (
    SELECT seq, rental_id,
           CASE WHEN back_seq IS NULL THEN 'NOT_FOUND'
                WHEN stored.return_date IS NULL AND seq = back_seq THEN 'RETURNED'
                ELSE 'ALREADY_RETURNED' END AS status,
           coalesce(stored.return_date, back_ts) AS return_date
    FROM by_id LEFT JOIN (SELECT * FROM rental JOIN first_by_id USING (rental_id)) AS stored USING (rental_id)
)
SELECT *, CASE status WHEN 'NOT_FOUND' THEN 'There is no such rental.'
                      WHEN 'RETURNED' THEN 'Rental ' || rental_id || ' is returned.'
                      ELSE 'Rental ' || rental_id || ' was returned before.' END AS message
FROM decided
"""

RENTALS_AFTER_RETURNS = f"""
WITH {_RETURNS_BY_ID}
SELECT rental_id, rental_date, inventory_id, customer_id, staff_id, coalesce(r.return_date, back_ts) AS return_date,
       CASE WHEN r.return_date IS NULL AND back_ts IS NOT NULL THEN back_ts ELSE r.last_update END AS last_update
FROM rental AS r LEFT JOIN first_by_id USING (rental_id)
"""

# Recursive CTE that replays each copy's rent requests in order, tracking the seq until which it is rented out.
_DESK_REPLAY = f"""RECURSIVE {_RENT}, {_RETURNS_BY_ID},
    by_seq AS (SELECT DISTINCT seq, ts, rent_seq FROM desk_request WHERE kind = 'return' AND rent_seq IS NOT NULL),
    queue AS (
        SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY seq) AS place
        FROM rent LEFT JOIN (
            SELECT rent_seq AS seq, min(by_seq.seq) AS back_seq, arg_min(ts, by_seq.seq) AS back_ts
            FROM by_seq WHERE by_seq.seq > rent_seq GROUP BY rent_seq
        ) USING (seq)
    ),
    walk(inventory_id, place, was_out, out_until) AS (
        SELECT inventory_id, CAST(0 AS BIGINT), false, out_until
        FROM (SELECT DISTINCT inventory_id FROM rent) LEFT JOIN (
            SELECT inventory_id, max(coalesce(back_seq, 9223372036854775807)) AS out_until
            FROM rental LEFT JOIN first_by_id USING (rental_id) WHERE return_date IS NULL GROUP BY inventory_id
        ) USING (inventory_id)
        UNION ALL
        SELECT q.inventory_id, q.place, coalesce(q.seq < w.out_until, false),
               CASE WHEN q.seq < w.out_until OR NOT q.known THEN w.out_until
                    ELSE coalesce(q.back_seq, 9223372036854775807) END
        FROM walk AS w JOIN queue AS q ON q.inventory_id = w.inventory_id AND q.place = w.place + 1
    ),
    decided AS (
        SELECT *, CASE WHEN was_out THEN 'UNAVAILABLE' WHEN known THEN 'REGISTERED' ELSE 'REJECTED' END AS status
        FROM queue LEFT JOIN walk USING (inventory_id, place)
    ),
    opened AS (
        SELECT *, {_max_id_sql("rental", "rental_id")} + row_number() OVER (ORDER BY seq) AS rental_id
        FROM decided WHERE status = 'REGISTERED'
    )"""

DESK_OUTCOMES = f"""
WITH {_DESK_REPLAY}
SELECT seq, 'rent' AS kind, decided.status, rental_id FROM decided LEFT JOIN opened USING (seq)
UNION ALL
SELECT seq, 'return', status, CASE WHEN status <> 'NOT_FOUND' THEN rental_id END FROM ({RETURN_OUTCOMES})
UNION ALL
SELECT b.seq, 'return',
       CASE WHEN o.seq IS NULL THEN 'NOT_FOUND' WHEN b.seq = o.back_seq THEN 'RETURNED' ELSE 'ALREADY_RETURNED' END,
       o.rental_id
FROM by_seq AS b LEFT JOIN opened AS o ON o.seq = b.rent_seq AND o.seq < b.seq
"""

RENTALS_AFTER_DESK = f"""
WITH {_DESK_REPLAY}
SELECT * FROM ({RENTALS_AFTER_RETURNS})
UNION ALL
SELECT rental_id, ts, inventory_id, customer_id, staff_id, back_ts, coalesce(back_ts, ts) FROM opened
"""

UNMET_DEMAND = f"""
WITH {_DESK_REPLAY}
SELECT film_id, store_id, copies, count(*) AS requests, count(*) FILTER (status = 'REGISTERED') AS registered,
       count(*) FILTER (status = 'UNAVAILABLE') AS unavailable,
       count(DISTINCT customer_id) FILTER (status = 'UNAVAILABLE') AS customers_refused
FROM decided
JOIN inventory USING (inventory_id)
JOIN (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL) USING (film_id, store_id)
GROUP BY film_id, store_id, copies HAVING unavailable > 0
"""

_STORE_TOTALS = "SELECT store_id, count(*) AS rentals, CAST(sum(fee) AS BIGINT) AS revenue FROM fact GROUP BY store_id"

STORE_EFFECTS = f"""
SELECT store_id, coalesce(b.rentals, 0) AS rentals_before, coalesce(a.rentals, 0) AS rentals_after,
       coalesce(b.revenue, 0) AS revenue_before, coalesce(a.revenue, 0) AS revenue_after
FROM (SELECT DISTINCT store_id FROM staff)
LEFT JOIN (WITH {STAR_CTES} {_STORE_TOTALS}) AS b USING (store_id)
LEFT JOIN (
    WITH new_rental AS ({RENTALS_AFTER_DESK}), {build_star_ctes("new_", ("rental",))} {_STORE_TOTALS}
) AS a USING (store_id)
"""

_SIGNUP = """
    signup AS (
        SELECT *, (SELECT min(city_id) FROM city AS c WHERE lower(c.city) = lower(r.city)) AS city_id
        FROM (SELECT DISTINCT * FROM desk_request WHERE kind = 'onboard') AS r
    )"""

_CUSTOMER_MATCH_CONDITION = """a.store_id = b.store_id AND lower(a.first_name) = lower(b.first_name)
    AND lower(a.last_name) = lower(b.last_name) AND lower(a.email) = lower(b.email)"""

CUSTOMER_MATCHES = f"""
WITH {_SIGNUP}
SELECT seq, min(b.customer_id) AS customer_id, count(b.customer_id) AS matches
FROM signup AS a LEFT JOIN (
    SELECT * FROM rental_customer WHERE address_id IN (SELECT address_id FROM address JOIN city USING (city_id))
) AS b ON {_CUSTOMER_MATCH_CONDITION}
GROUP BY seq
"""

_NEW_CUSTOMERS = f"""{_SIGNUP},
    stored AS (SELECT seq, customer_id AS stored_id FROM ({CUSTOMER_MATCHES})),
    hopeful AS (
        SELECT * FROM signup JOIN stored USING (seq)
        WHERE stored_id IS NULL AND city_id IS NOT NULL AND store_id IN (SELECT store_id FROM staff)
    ),
    created AS (
        SELECT *, {_max_id_sql("rental_customer", "customer_id")} + row_number() OVER (ORDER BY seq) AS new_id,
               {_max_id_sql("address", "address_id")} + row_number() OVER (ORDER BY seq) AS address_id
        FROM hopeful AS a WHERE NOT EXISTS (FROM hopeful AS b WHERE {_CUSTOMER_MATCH_CONDITION} AND b.seq < a.seq)
    )"""

SIGNUP_OUTCOMES = f"""
WITH {_NEW_CUSTOMERS}
SELECT a.seq,
       CASE WHEN own.seq IS NOT NULL THEN 'CREATED'
            WHEN coalesce(stored.stored_id, b.new_id) IS NOT NULL THEN 'EXISTING' ELSE 'REJECTED' END AS status,
       coalesce(stored.stored_id, b.new_id, own.new_id) AS customer_id, own.address_id
FROM signup AS a
JOIN stored ON stored.seq = a.seq
LEFT JOIN created AS own ON own.seq = a.seq
LEFT JOIN created AS b ON {_CUSTOMER_MATCH_CONDITION} AND b.seq < a.seq
"""

NEW_CUSTOMERS_WITH_ADDRESSES = f"""
WITH {_NEW_CUSTOMERS}
SELECT new_id AS customer_id, store_id, {_capitalize_sql("first_name")} AS first_name,
       {_capitalize_sql("last_name")} AS last_name, lower(email) AS email, true AS activebool, 1 AS active,
       CAST(ts AS DATE) AS create_date, ts AS last_update, address_id, {_capitalize_sql("address")} AS address,
       {_capitalize_sql("address2")} AS address2, {_capitalize_sql("district")} AS district, city_id, postal_code, phone
FROM created
"""

ADDRESS_OUTCOMES = f"""
WITH {_SIGNUP}, stored AS (
    SELECT city_id, lower(a.address) AS folded, min(address_id) AS id, arg_min(a.address, address_id) AS line
    FROM address AS a GROUP BY ALL
), asked AS (
    SELECT seq, city_id, address, lower(address) AS folded FROM signup
), created AS (
    SELECT city_id, folded, {_max_id_sql("address", "address_id")} + row_number() OVER (ORDER BY min(seq)) AS id,
           arg_min({_capitalize_sql("address")}, seq) AS line, min(seq) AS creator
    FROM asked ANTI JOIN stored USING (city_id, folded)
    WHERE city_id IS NOT NULL AND folded IS NOT NULL GROUP BY city_id, folded
)
SELECT seq, CASE WHEN id IS NULL THEN 'REJECTED' WHEN seq = creator THEN 'CREATED' ELSE 'EXISTING' END AS status,
       city_id, id AS address_id, line AS address
FROM asked LEFT JOIN (FROM stored UNION ALL BY NAME FROM created) USING (city_id, folded)
"""

# DuckDB's `levenshtein` counts bytes, so the characters in each pair of names are first mapped to single bytes.
CITY_SUGGESTIONS = f"""
WITH {_SIGNUP}, unknown_city AS (
    SELECT seq, city AS requested_city FROM signup WHERE city IS NOT NULL AND city_id IS NULL
), spelt AS (
    SELECT requested_city, city_id, city.city AS suggested_city,
           regexp_extract_all(lower(requested_city), '(?s).') AS a, regexp_extract_all(lower(city.city), '(?s).') AS b,
           list_sort(list_distinct(a || b)) AS alphabet
    FROM (SELECT DISTINCT requested_city FROM unknown_city)
    JOIN city ON abs(length(requested_city) - length(city.city)) <= 2
), near AS (
    SELECT requested_city, city_id, suggested_city, CAST(levenshtein(
               array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
               array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')) AS INTEGER) AS distance
    FROM spelt WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY requested_city ORDER BY distance, city_id) = 1
)
SELECT seq, requested_city, city_id, suggested_city, distance FROM unknown_city LEFT JOIN near USING (requested_city)
"""
