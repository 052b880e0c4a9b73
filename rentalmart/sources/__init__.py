"""Table readers and writers for Parquet snapshots, versioned storage, CSV extracts and databases."""
