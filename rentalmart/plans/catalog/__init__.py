"""Film catalog search and sorting."""
