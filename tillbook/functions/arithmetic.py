"""Monetary sums and ratios that are deterministic regardless of Spark partitioning."""

from __future__ import annotations


def sum_money(amount: str) -> str:
    """Sum an amount exactly as decimal(24,2), returning 0 for empty input."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(24,2))"


def to_fixed_point(value: str, digits: int = 16) -> str:
    """Cast a double to a high-scale decimal so that sums do not depend on row order."""
    return f"try_cast({value} AS DECIMAL(38,{digits}))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rounded_ratio(numerator: str, denominator: str, digits: int = 4) -> str:
    """Divide counts or amounts using decimal arithmetic, so that ties round away from zero.

    The result is null if the denominator is 0.
    """
    quotient = f"try_divide(try_cast({numerator} AS DECIMAL(20,2)), try_cast({denominator} AS DECIMAL(20,2)))"
    return f"try_cast({quotient} AS DECIMAL(14,{digits}))"


def rate(numerator: str, denominator: str) -> str:
    """Return the ratio rounded to four decimal places, or 0 if the denominator is 0 or null."""
    return f"coalesce({rounded_ratio(numerator, denominator)}, 0)"
