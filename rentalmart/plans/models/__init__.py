"""Models trained on the rental history. Each uses only data available before its cutoff date."""
