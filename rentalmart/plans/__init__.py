"""Batch jobs organized by domain.

In each package, `jobs` contains the entry points, which take a SparkSession and the directory of the operational
tables and return a DataFrame. `sql` contains equivalent DuckDB queries that the tests use as a reference.
"""
