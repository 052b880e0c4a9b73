"""Entry points for the access audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.plans.access.grants import (
    resolve_roles,
    resolve_permissions,
    with_allowed,
)
from rentalmart.sources.tables import Tables


def role_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the role hierarchy, with the minimum depth of each membership."""
    return resolve_roles(Tables(spark, data_dir)["role_grant"])


def audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged request against the caller's permissions to identify unauthorized requests."""
    tables = Tables(spark, data_dir)
    requests = tables["desk_request"].select("seq", "username", "kind").distinct()
    return with_allowed(requests, resolve_permissions(tables["role_grant"]))


def permission_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source grant and usage of each staff login's permissions to identify unused ones."""
    tables = Tables(spark, data_dir)
    requests = tables["desk_request"].select("seq", "ts", "username", "kind").distinct()
    usage = requests.groupBy("username", "kind").agg(
        F.count("*").alias("requests"), F.max("ts").alias("last_used")
    )
    staff_permissions = resolve_permissions(tables["role_grant"]).join(
        tables["staff"], "username", "left_semi"
    )
    return staff_permissions.join(usage, ["username", "kind"], "left").fillna(
        {"requests": 0}
    )
