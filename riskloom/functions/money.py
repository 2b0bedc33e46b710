"""SQL expressions for monetary statistics that are exact up to the final division.

Amounts are represented as integer cents. Their count, sum and sum of squares can be added and subtracted
without rounding error, so a refund nets its purchase to exactly 0, equal amounts have a standard deviation of
exactly 0, and a very large amount causes no precision loss after it exits a sliding window.
"""

from __future__ import annotations


def to_cents(amount: str) -> str:
    """Convert an amount of any numeric type to integer cents."""
    return f"CAST(CAST({amount} AS DECIMAL(18,2)) * 100 AS BIGINT)"


def squared(cents: str) -> str:
    """Return the exact square as a decimal, since it may overflow a long."""
    return _decimal_product(cents, cents)


def _decimal_product(left: str, right: str) -> str:
    return f"(CAST({left} AS DECIMAL(19,0)) * CAST({right} AS DECIMAL(19,0)))"


def sum_amount(count: str, sum_cents: str) -> str:
    """Return the sum in currency units, or null if there are no amounts."""
    return f"IF({count} > 0, {sum_cents} / 100D, NULL)"


def mean(count: str, sum_cents: str) -> str:
    """Return the mean in currency units, or null if there are no amounts."""
    return f"(try_divide({sum_cents}, {count}) / 100D)"


def sample_std(count: str, sum_cents: str, sum_squares: str) -> str:
    """Return the sample standard deviation in currency units, or null with fewer than two amounts.

    Squared deviations from the mean truncated to whole cents are summed exactly to avoid catastrophic
    cancellation. Only the small correction for the mean's fractional cent uses floating point.
    """
    remainder = f"({sum_cents} % {count})"
    shifted_sum_squares = f"{sum_squares} - {_decimal_product(f'{sum_cents} DIV {count}', f'{sum_cents} + {remainder}')}"
    centered_sum_squares = (
        f"CAST({shifted_sum_squares} AS DOUBLE) - {remainder} / {count} * {remainder}"
    )
    return (
        f"IF({count} > 1, sqrt(({centered_sum_squares}) / ({count} - 1)) / 100D, NULL)"
    )


def zscore(cents: str, mean_amount: str, std_amount: str) -> str:
    """Return an amount's z-score. A zero or null standard deviation is treated as 1; a null amount returns 0."""
    return f"coalesce(({cents} / 100D - {mean_amount}) / IF({std_amount} > 0, {std_amount}, 1D), 0D)"
