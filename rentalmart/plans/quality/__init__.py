"""Data quality: database-style constraint checks and source-to-mart reconciliation."""
