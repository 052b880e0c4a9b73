"""Batch processing of rent, return and sign-up requests, with the same result as processing them sequentially."""
