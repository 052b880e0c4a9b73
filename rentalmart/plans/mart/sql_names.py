"""Persistent SQL views over the published mart, registered in the catalog shared across sessions.

Every view selects from a single union view over the five tables of a version. Replacing the union view switches them
all atomically, and Spark prunes the other tables' branches from each query plan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from rentalmart.operators.changes import DELETE
from rentalmart.plans.mart.facts import DIMENSION_KEYS
from rentalmart.plans.mart.star import ACTOR_VIEW, FACT_TABLE, MART_SCHEMAS
from rentalmart.sources import files
from rentalmart.sources.sql_text import parquet_table, quote_identifier, quote_literal
from rentalmart.sources.store import Draft, TableStore, Version

_NAMESPACES = "sql_namespaces"
_UNION_VIEW = "published_mart"
_COLUMN_TYPES = {
    field.name: field.dataType.simpleString()
    for schema in MART_SCHEMAS.values()
    for field in schema
}


def register_views(store: TableStore, namespace: str) -> None:
    """Register the five table views and the per-actor view in a namespace. They are empty until a mart is published.

    Every later job that publishes a mart at this location updates the views. Registration is idempotent, and also
    refreshes views left stale by a job that stopped right after publishing.
    """
    draft = store.begin()
    if namespace not in (
        registered_namespaces := draft.properties.get(_NAMESPACES, [])
    ):
        draft.properties[_NAMESPACES] = [*registered_namespaces, namespace]
        draft.publish()
    _update_views(draft, namespace)


def publish_mart(draft: Draft) -> None:
    """Publish a draft of the mart and update the views in every registered namespace."""
    draft.publish()
    for namespace in draft.properties.get(_NAMESPACES, []):
        _update_views(draft, namespace)


def _update_views(version: Version, namespace: str) -> None:
    spark = version.spark
    quoted_namespace = quote_identifier(namespace)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted_namespace} LOCATION {quote_literal(f'{version.store.location}/_catalog')}"
    )
    union_query = " UNION ALL ".join(
        _build_union_branch(version, name) for name in MART_SCHEMAS
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_namespace}.{_UNION_VIEW} AS {union_query}"
    )

    views = {
        name: f"SELECT {', '.join(schema.names)} FROM {quoted_namespace}.{_UNION_VIEW} WHERE table_name = '{name}'"
        for name, schema in MART_SCHEMAS.items()
    }
    views[ACTOR_VIEW] = f"""
        SELECT fact_key, {', '.join(DIMENSION_KEYS)}, rental_id, category, trim(name) AS actor, rental_count, fee
        FROM {quoted_namespace}.{FACT_TABLE}
        JOIN (SELECT film_key, category, explode(split(actors, ',')) AS name FROM {quoted_namespace}.dim_film) USING (film_key)
    """
    for name, query in views.items():
        if not spark.catalog.tableExists(f"{quoted_namespace}.{name}"):
            spark.sql(f"CREATE VIEW {quoted_namespace}.{name} AS {query}")


def _build_typed_select_list(
    columns: Iterable[str], available_columns: Collection[str] = ()
) -> str:
    """Build a select list that casts `columns` to their declared types, using NULL for unavailable columns."""
    return ", ".join(
        f"CAST({name if name in available_columns else 'NULL'} AS {_COLUMN_TYPES[name]}) AS {name}"
        for name in columns
    )


def _build_union_branch(version: Version, name: str) -> str:
    if name not in version:
        return f"SELECT '{name}' AS table_name, {_build_typed_select_list(_COLUMN_TYPES)} WHERE false"
    select_list = _build_typed_select_list(_COLUMN_TYPES, MART_SCHEMAS[name].names)
    return f"SELECT '{name}' AS table_name, {select_list} FROM ({_build_table_query(version, name)})"


def _build_table_query(version: Version, name: str) -> str:
    """Build the SQL equivalent of `Version.read`."""
    table = version.tables[name]
    select_list = ", ".join(table.schema.names)
    key = table.key[0]
    branches = [f"SELECT {_build_typed_select_list(table.schema.names)} WHERE false"]
    for folder in table.rows:
        if (
            not version.spark.read.schema(table.schema)
            .parquet(files.literal(folder))
            .inputFiles()
        ):
            continue
        conditions = [
            f"_metadata.file_path != {quote_literal(path)}"
            for path in table.retired.get(folder, [])
        ]
        if (
            table.compacted
            and "_op" in version.spark.read.parquet(files.literal(folder)).columns
        ):
            conditions.append(f"_op IS DISTINCT FROM '{DELETE}'")
        branches.append(
            f"SELECT {select_list} FROM {parquet_table(folder)} WHERE {' AND '.join(conditions) or 'true'}"
        )
    base_query = " UNION ALL ".join(branches)
    if not table.changes:
        return base_query
    changes_query = " UNION ALL ".join(
        f"SELECT seq, op, {select_list} FROM {parquet_table(folder)}"
        for folder in table.changes
    )
    return f"""
        SELECT {select_list} FROM ({base_query}) ANTI JOIN ({changes_query}) USING ({key})
        UNION ALL
        SELECT {select_list} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) AS age FROM ({changes_query}))
        WHERE age = 1 AND op != '{DELETE}'
    """
