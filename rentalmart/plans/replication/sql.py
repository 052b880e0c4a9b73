"""Reference DuckDB queries for replication, run against views named after the operational tables."""

from collections.abc import Iterable

from rentalmart.plans.replication.feed import FED_TABLES
from rentalmart.sources.schemas import SCHEMAS, SNAPSHOT_TABLES, get_key_column


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL, matching columns by name."""
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def _change_log_sql(table: str, condition: str = "true") -> str:
    return f"(SELECT * FROM change_log WHERE source_table = '{table}' AND {get_key_column(table)} IS NOT NULL AND {condition})"


def table_after_changes_sql(table: str, condition: str = "true") -> str:
    """Build a query that applies the changes matching `condition` to a table, adding `last_seq` to changed rows."""
    key = get_key_column(table)
    columns = ", ".join(SCHEMAS[table].names)
    return f"""
    SELECT {columns}, seq AS last_seq
    FROM (
        SELECT {columns}, seq, op FROM {_change_log_sql(table, condition)}
        UNION ALL SELECT {columns}, NULL, 'I' FROM {table}
    )
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'D'
    """


RENTALS_AFTER_CHANGES = (
    f"SELECT * EXCLUDE (last_seq) FROM ({table_after_changes_sql('rental')})"
)

REPLICA_RECONCILIATION = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS replica_rows,
               CAST(0 AS BIGINT) AS differing_rows FROM {table}"""
    for table in SNAPSHOT_TABLES
)

REPLICA_PHASES = union_all(
    f"""SELECT '{phase}' AS phase, '{table}' AS table_name, count(*) AS row_count, count(last_seq) AS changed_rows,
               (SELECT max(seq) FROM {_change_log_sql(table, condition)}) AS last_seq
        FROM ({table_after_changes_sql(table, condition)})"""
    for phase, tables, condition in (
        ("running", ("rental", "rental_customer"), "ts < '2025-01-15'"),
        ("extended", FED_TABLES, "ts < '2025-01-15'"),
        ("current", FED_TABLES, "true"),
    )
    for table in tables
)

LAST_CHANGES = union_all(
    f"""SELECT source_table, {get_key_column(table)} AS row_id, max(seq) AS last_seq, arg_max(op, seq) AS last_op,
               arg_max(ts, seq) AS last_ts, arg_min(op, seq) AS first_op, count(DISTINCT seq) AS changes
        FROM {_change_log_sql(table)} GROUP BY ALL"""
    for table in FED_TABLES
)


def _drift_sql(table: str) -> str:
    key, *value_columns = SCHEMAS[table].names
    diff_exprs = ", ".join(
        f"CASE WHEN s.{column} IS DISTINCT FROM r.{column} THEN '{column}' END"
        for column in sorted(value_columns)
    )
    return f"""
    SELECT * FROM (
        SELECT '{table}' AS table_name, coalesce(s.{key}, r.{key}) AS row_id,
               CASE WHEN r.{key} IS NULL THEN 'missing' WHEN s.{key} IS NULL THEN 'extra'
                    ELSE 'changed' END AS difference,
               CASE WHEN s.{key} = r.{key} THEN concat_ws(',', {diff_exprs}) END AS changed_columns
        FROM ({table_after_changes_sql(table)}) AS s FULL JOIN {table} AS r ON s.{key} = r.{key}
    ) WHERE changed_columns IS DISTINCT FROM ''
    """


REPLICA_DRIFT = union_all(map(_drift_sql, FED_TABLES))

REPLICATION_LAG = """
WITH change AS (
    SELECT source_table, CAST(ts AS DATE) AS commit_date, seq, received_ts,
           epoch_us(received_ts) - epoch_us(ts) AS lag_us, count(*) AS deliveries
    FROM change_log GROUP BY ALL
), placed AS (
    SELECT *,
           min(received_ts) OVER (PARTITION BY source_table ORDER BY seq DESC) < received_ts AS was_overtaken,
           100 * count(*) OVER (PARTITION BY source_table, commit_date ORDER BY lag_us)
               // count(*) OVER (PARTITION BY source_table, commit_date) AS percentile
    FROM change
)
SELECT source_table, commit_date, count(*) AS changes, CAST(sum(deliveries - 1) AS BIGINT) AS redeliveries,
       min(lag_us) FILTER (percentile >= 50) AS median_lag_us, min(lag_us) FILTER (percentile >= 99) AS p99_lag_us,
       max(lag_us) AS max_lag_us, count(*) FILTER (was_overtaken) AS overtaken
FROM placed GROUP BY source_table, commit_date
"""

ADDRESS_HISTORY = f"""
WITH state AS (
    SELECT DISTINCT customer_id, seq, ts, op <> 'D' AS present, CASE WHEN op <> 'D' THEN address_id END AS address_id
    FROM {_change_log_sql("rental_customer")}
    UNION ALL SELECT customer_id, NULL, NULL, true, address_id FROM rental_customer
), turn AS (
    SELECT * FROM state
    WINDOW w AS (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
    QUALIFY lag(present) OVER w IS DISTINCT FROM present OR lag(address_id) OVER w IS DISTINCT FROM address_id
)
SELECT customer_id, CAST(count(*) FILTER (present) OVER w AS INTEGER) AS version, address_id,
       ts AS valid_from, lead(ts) OVER w AS valid_to
FROM turn
WINDOW w AS (PARTITION BY customer_id ORDER BY seq NULLS FIRST)
QUALIFY present
"""
