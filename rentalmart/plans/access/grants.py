"""Role-based permission resolution.

A `role` grant makes the grantee a member of a role; an `execute` grant authorizes one request kind. Members
inherit permissions from their roles transitively, but roles never inherit from members. Names must match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.operators.graphs import shortest_paths
from rentalmart.operators.skew import build_lookup_table


def _filter_by_kind(grants: DataFrame, kind: str) -> DataFrame:
    return grants.filter(F.col("kind") == kind).select("grantee", "grant_name")


def resolve_roles(grants: DataFrame) -> DataFrame:
    """Return a (grantee, role_name, depth) row per effective role of each login or role; depth 1 is a direct grant."""
    return shortest_paths(
        _filter_by_kind(grants, "role").toDF("source", "target")
    ).toDF("grantee", "role_name", "depth")


def resolve_permissions(grants: DataFrame) -> DataFrame:
    """Return one row per `username` and permitted request `kind`, with the nearest grant that authorizes it.

    `granted_to` is that grant's grantee and `depth` is its distance in the role hierarchy (0 for a direct grant).
    """
    execute_grants = _filter_by_kind(grants, "execute").toDF("granted_to", "kind")
    direct = execute_grants.withColumns(
        {"username": F.col("granted_to"), "depth": F.lit(0)}
    )
    inherited = (
        resolve_roles(grants)
        .toDF("username", "granted_to", "depth")
        .join(execute_grants, "granted_to")
    )
    nearest_grant = F.min(F.struct("depth", "granted_to")).alias("nearest")
    permissions = build_lookup_table(
        direct.unionByName(inherited), ["username", "kind"], nearest_grant
    )
    return permissions.select("username", "kind", "nearest.granted_to", "nearest.depth")


def with_allowed(requests: DataFrame, permissions: DataFrame) -> DataFrame:
    """Add an `allowed` column indicating whether the request's username and kind appear in `permissions`."""
    joined = requests.join(permissions, ["username", "kind"], "left")
    return joined.select(*requests.columns, F.col("depth").isNotNull().alias("allowed"))
