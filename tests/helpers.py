"""Helpers for writing test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from rentalmart.sources.files import get_java_class
from rentalmart.sources.schemas import SCHEMAS


def write_rows(path: Path, table: str, records: list[dict]) -> None:
    """Write records to a Parquet file using the table's schema. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(
    folder: Path, tables: dict[str, list[dict]], leave_out: str | None = None
) -> str:
    """Write one Parquet file per table except `leave_out`. Tables missing from `tables` are written empty."""
    for table in SCHEMAS.keys() - {leave_out}:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df) -> Counter:
    """Collect a DataFrame's rows into a multiset for order-independent comparison."""
    return Counter(rows(df))


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Assert that `df` has the query's columns and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""

    def sort_rows(result):
        return sorted(
            result,
            key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
        )

    columns, expected = query_duckdb(data_dir, sql)
    expected_approx = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sort_rows(expected)
    ]
    assert df.columns == columns
    assert sort_rows(rows(df)) == expected_approx


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_rows_read(spark, action) -> int:
    """Return the number of rows read from files during `action`, according to Spark task metrics."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def count_rows_shuffled(spark, action) -> int:
    """Return the number of shuffle records written during `action`."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def _capture_stages(spark, action):
    sc = spark._jsc.sc()
    empty_list = get_java_class(spark, "java.util.ArrayList")()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first():
        sc.listenerBus().waitUntilEmpty()
        stages = (
            sc.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
