"""Entry points for data quality jobs. Each check returns its violations, so valid tables produce no rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentalmart.functions.text import fold_case
from rentalmart.operators.constraints import (
    find_rule_violations,
    find_duplicate_keys,
    find_orphan_keys,
    find_missing_values,
)
from rentalmart.operators.frames import union_with_label
from rentalmart.plans.quality import rules
from rentalmart.plans.quality.reconciliation import (
    reconcile_monthly_totals,
    find_payment_discrepancies,
    get_rental_load_outcomes,
)
from rentalmart.sources.schemas import get_key_column
from rentalmart.sources.store import TableStore
from rentalmart.sources.tables import Tables


def table_scan(
    spark: SparkSession, data_dir: str, table: str = "rental_customer"
) -> DataFrame:
    """Read a full table with its declared schema. Raise a `SchemaError` naming any mismatched column."""
    return Tables(spark, data_dir)[table]


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    required: Mapping[str, Sequence[str]] = rules.REQUIRED_COLUMNS,
) -> DataFrame:
    """List each null in a `required` column, by table, column and row id."""
    tables = Tables(spark, data_dir)
    violations = {
        name: find_missing_values(tables[name], columns, get_key_column(name))
        for name, columns in required.items()
    }
    return union_with_label("table_name", violations)


def check_unique(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, Sequence[str]] = rules.NATURAL_KEYS,
) -> DataFrame:
    """Return one row per duplicate natural key, with the minimum and maximum ids of the rows that share it."""
    tables = Tables(spark, data_dir)

    def find_duplicates(name: str) -> DataFrame:
        case_folded = {
            column: fold_case(column) for column in rules.CASELESS_COLUMNS.get(name, ())
        }
        return find_duplicate_keys(
            tables[name].withColumns(case_folded), keys[name], get_key_column(name)
        ).drop(*keys[name])

    return union_with_label(
        "table_name", {name: find_duplicates(name) for name in keys}
    )


def check_predicate(
    spark: SparkSession,
    data_dir: str,
    predicates: Mapping[str, Mapping[str, str]] = rules.PREDICATES,
) -> DataFrame:
    """List each row for which one of the named SQL `predicates` is false. A null result is not a violation."""
    tables = Tables(spark, data_dir)
    violations = {
        name: find_rule_violations(tables[name], table_rules, get_key_column(name))
        for name, table_rules in predicates.items()
    }
    return union_with_label("table_name", violations).select(
        "rule_name", "table_name", "row_id"
    )


def check_foreign_key(
    spark: SparkSession,
    data_dir: str,
    foreign_keys: Mapping[str, Mapping[str, str]] = rules.FOREIGN_KEYS,
) -> DataFrame:
    """List each foreign key value missing from its parent table, with the number of rows that reference it."""
    tables = Tables(spark, data_dir)

    def find_orphans(child: str) -> DataFrame:
        violations = {
            column: find_orphan_keys(tables[child], tables[parent], [column]).toDF(
                "missing_id", "row_count"
            )
            for column, parent in foreign_keys[child].items()
        }
        return union_with_label("column_name", violations)

    return union_with_label(
        "table_name", {child: find_orphans(child) for child in foreign_keys}
    )


def rentals_missing_from_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine rentals that produce no fact rows, and return each one's first failure reason and fee."""
    dropped = (
        get_rental_load_outcomes(Tables(spark, data_dir))
        .dropna(subset=["reason"])
        .drop("facts")
    )
    quarantine = TableStore(spark, location).publish_table(
        "quarantined_rental", dropped
    )
    return quarantine.select("rental_id", "reason", "fee")


def reconcile_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source totals with mart totals for each month to explain any difference.

    Rentals with no fact rows are subtracted, and the extra fact rows of multi-category films are added.
    """
    return reconcile_monthly_totals(get_rental_load_outcomes(Tables(spark, data_dir)))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rental ids with missing, multiple, orphaned or mismatched payments."""
    tables = Tables(spark, data_dir)
    return find_payment_discrepancies(tables["rental"], tables["payment"])
