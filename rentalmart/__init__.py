"""Spark jobs for a film-rental chain: star schema, reports, point-of-sale operations and replicas."""

from rentalmart.session import build_session
from rentalmart.sources.store import TableStore
from rentalmart.sources.tables import Tables

__all__ = ["TableStore", "Tables", "build_session"]
