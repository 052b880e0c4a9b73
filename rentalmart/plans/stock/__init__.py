"""Availability and utilization of physical film copies."""
