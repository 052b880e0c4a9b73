"""Database constraints implemented as DataFrame checks, since Parquet does not enforce any.

Nulls follow SQL semantics: a key containing a null is never a duplicate, a rule that evaluates to null
passes, and so does a null foreign key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.bits import bit_mask
from rentalmart.operators.frames import union_all
from rentalmart.operators.skew import reset_partitioning

_OWNED, _OFFERED, _NEEDED = range(3)


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column | str], id_col: str
) -> DataFrame:
    """Return (rule_name, row_id) for each rule that a row violates. Rules are Columns or SQL expressions."""
    violations = {
        name: ~(F.expr(rule) if isinstance(rule, str) else rule)
        for name, rule in rules.items()
    }
    rule_names = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return (
        df.filter(reduce(or_, violations.values()))
        .select(F.explode(rule_names).alias("rule_name"), F.col(id_col).alias("row_id"))
        .filter(F.col("rule_name").isNotNull())
    )


def find_missing_values(
    df: DataFrame, required_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return (column_name, row_id) for each null in a required column."""
    rules = {column: F.col(column).isNotNull() for column in required_cols}
    return find_rule_violations(df, rules, id_col).withColumnRenamed(
        "rule_name", "column_name"
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return the duplicated key values with their first_id, last_id and row_count."""
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.min(id_col).alias("first_id"),
            F.max(id_col).alias("last_id"),
            F.count("*").alias("row_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    child: DataFrame,
    parent: DataFrame,
    key_cols: Sequence[str],
    parent_key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the foreign key values missing from the parent, each with its child row_count."""
    parent_keys = parent.select(*(parent_key_cols or key_cols)).toDF(*key_cols)
    child_keys = (
        child.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return child_keys.join(parent_keys, list(key_cols), "left_anti")


@dataclass(frozen=True)
class ConstrainedTable:
    """A table with its constraints.

    `key` is its integer primary key. `parents` maps each integer foreign key to the table it references.
    """

    rows: DataFrame
    key: str
    required: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    rules: Sequence[str] = ()
    parents: Mapping[str, DataFrame] = field(default_factory=dict)

    def violating_rows(self) -> DataFrame:
        """Return the rows that violate at least one constraint. Each row is returned only once."""
        invalid_keys = [
            find_duplicate_keys(self.rows, key, self.key).select(*key)
            for key in ([self.key], *self.unique)
        ]
        invalid_keys += [
            find_orphan_keys(self.rows, parent, [key]).select(key)
            for key, parent in self.parents.items()
        ]
        flagged_df = self.rows.withColumn("_broken", F.expr(self._row_is_broken()))
        for keys_df in invalid_keys:
            flagged_keys = reset_partitioning(keys_df, keys_df.columns).withColumn(
                "_offends", F.lit(True)
            )
            joined = flagged_df.join(flagged_keys, keys_df.columns, "left")
            flagged_df = joined.withColumn(
                "_broken", F.col("_broken") | F.col("_offends")
            ).drop("_offends")
        return flagged_df.filter("_broken").select(*self.rows.columns)

    def claims(self) -> DataFrame:
        """Encode the constraints as (check, role, value) rows with integer values.

        All constraints hold if, within each check, the `_OWNED` values are unique and every `_NEEDED` value
        also appears as `_OFFERED`.
        """
        table_checks = [(_NEEDED, column) for column in self.parents]
        table_checks += [(_OWNED, self.key)]
        table_checks += [
            (_OWNED, f"if({_any_null(key)}, NULL, xxhash64({', '.join(key)}))")
            for key in self.unique
        ]
        # This last check has no `_OFFERED` values, so any invalid row fails it.
        table_checks += [(_NEEDED, f"if({self._row_is_broken()}, 0, NULL)")]

        def unpivot_checks(
            df: DataFrame, checks: Sequence[tuple[int, str]], first_check_id: int = 0
        ) -> DataFrame:
            exprs = [
                f"{check_id}, {role}, bigint({value})"
                for check_id, (role, value) in enumerate(checks, first_check_id)
            ]
            return df.selectExpr(
                f"stack({len(exprs)}, {', '.join(exprs)}) AS (check, role, value)"
            )

        parent_keys = [
            unpivot_checks(parent, [(_OFFERED, key)], i)
            for i, (key, parent) in enumerate(self.parents.items())
        ]
        return union_all(
            [unpivot_checks(self.rows, table_checks), *parent_keys]
        ).filter("value IS NOT NULL")

    def _row_is_broken(self) -> str:
        return " OR ".join(
            [
                _any_null([self.key, *self.required]),
                *(f"NOT ({rule})" for rule in self.rules),
            ]
        )


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{column} IS NULL" for column in columns)


def count_violations(tables: Sequence[ConstrainedTable]) -> list[int]:
    """Count the rows that violate a constraint in each table.

    All tables are pre-checked with one scan and one shuffle, without a join. Values are packed into 64-bit bitmaps,
    so dense and hot keys shuffle very little data. Only tables that fail the pre-check are validated row by row.
    """
    checks_df = union_all(
        table.claims().withColumn("table", F.lit(index))
        for index, table in enumerate(tables)
    )

    def build_bitmap(role: int) -> Column:
        return F.zeroifnull(
            F.bit_or(F.when(F.col("role") == role, bit_mask(F.col("value"))))
        )

    has_duplicates = F.count_if(F.col("role") == _OWNED) > F.bit_count(
        build_bitmap(_OWNED)
    )
    has_unmatched = (
        build_bitmap(_NEEDED).bitwiseAND(F.bitwise_not(build_bitmap(_OFFERED))) != 0
    )
    blocks = checks_df.groupBy("table", "check", F.shiftright("value", 6)).agg(
        (has_duplicates | has_unmatched).alias("fails")
    )
    failed_tables = blocks.filter("fails").agg(F.collect_set("table")).first()[0]
    return [
        table.violating_rows().count() if index in failed_tables else 0
        for index, table in enumerate(tables)
    ]
