"""Rental pricing: a flat rate for each whole day a film is rented."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentalmart.functions.times import whole_days

DAILY_RATE = 500


def billed_days(start_col: str = "rental_date", end_col: str = "return_date") -> Column:
    """Return the whole days rented, with a minimum of 1. Open, undated and back-dated rentals are billed one day."""
    return F.greatest(whole_days(F.col(start_col), F.col(end_col)), F.lit(1))


def fee(
    start_col: str = "rental_date",
    end_col: str = "return_date",
    daily_rate: int = DAILY_RATE,
) -> Column:
    """Compute the rental fee as billed days times the daily rate, regardless of payments."""
    return billed_days(start_col, end_col) * daily_rate


def total_amount(amount_col: str = "amount") -> Column:
    """Sum a group's payments as an exact decimal, returning 0 if all amounts are null."""
    return F.zeroifnull(F.sum(amount_col)).cast("decimal(20,2)")
