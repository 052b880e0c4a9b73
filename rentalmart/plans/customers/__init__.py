"""Customer and staff analytics: lifetime value, retention, rental behavior and duplicate accounts."""
