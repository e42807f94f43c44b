"""Money arithmetic.

Amounts are doubles with two decimal places. Summing doubles and rounding the
result drifts at half cents, so sums are taken over whole cents as ``bigint``
(exact, and a plain long sum inside generated code) and turned back into a
double once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """A two-decimal amount as whole cents; null stays null."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.round(col * 100).cast("bigint")


def from_cents(total_cents: Column | str) -> Column:
    """Whole cents back to a double amount (null stays null)."""
    col = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    return (col / F.lit(100.0)).cast("double")


def revenue(amount: Column | str) -> Column:
    """Aggregate: sum of amounts to 2 decimals, null when every amount is null."""
    return from_cents(F.sum(cents(amount)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
