"""Replication of the operational tables: the initial snapshot, the change feed, and health checks for both."""
