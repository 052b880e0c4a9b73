"""Read and write CSV in a portable format that round-trips without loss.

Files are UTF-8 with a header. Quotes are escaped by doubling, null is an empty field, and an empty string is `""`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentalmart.sources import files

# Multiline CSV files aren't splittable across tasks, so limit their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: str) -> None:
    """Write `df` as CSV to a new directory, partitioned by `partition_by`."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        partition_by
    ).csv(path)


def replace_csv(df: DataFrame, path: str, partition_by: str) -> None:
    """Write CSV to a staging directory, then move it to `path`. Existing data is archived under `<path>_earlier`."""
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    write_csv(df, f"{path}_unfinished/{write_id}", partition_by)
    files.move(spark, path, f"{path}_earlier/{write_id}")
    files.move(spark, f"{path}_unfinished/{write_id}", path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by `write_csv`, failing on malformed records."""
    # Empty fields are always read as null. With the default nullValue, quoted empty strings would be too.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(files.literal(path), multiLine=True, mode="FAILFAST").select(
        *schema.names
    )
