"""SQL quoting helpers for view and function definitions, which don't support parameter binding."""

from __future__ import annotations

from rentalmart.sources import files


def quote_identifier(name: str) -> str:
    """Escape and quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_table(path: str) -> str:
    """Return a FROM clause table reference for the Parquet file or directory at `path`."""
    return f"parquet.{quote_identifier(files.literal(path))}"
