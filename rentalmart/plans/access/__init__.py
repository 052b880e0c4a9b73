"""Audit the request log against roles and grants. This package does not block requests."""
