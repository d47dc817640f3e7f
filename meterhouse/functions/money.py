"""Exact decimal aggregates, and the few conversions of monetary amounts to floating point."""

from __future__ import annotations


def as_money(amount: str) -> str:
    """Cast the amount to the decimal type used for report totals."""
    return f"CAST({amount} AS DECIMAL(20,2))"


def or_zero(amount: str) -> str:
    """Coalesce a null amount to 0, preserving its type.

    Spark stores a decimal literal as a ``BigDecimal``, which slows down every sum and comparison that
    uses it. An integer cast to decimal is backed by a long, like the stored amounts.
    """
    return f"coalesce({amount}, CAST(0 AS DECIMAL(3,2)))"


def cents(amount: str) -> str:
    """Convert a stored amount to integer cents, for exact arithmetic without ``BigDecimal``.

    Amounts have at most ten digits, so the intermediate cast to double loses no precision.
    """
    return f"CAST(rint(CAST({amount} AS DOUBLE) * 100) AS BIGINT)"


def money_sum(amount: str, where: str | None = None) -> str:
    """Return the exact sum over rows matching ``where``. Nulls and empty groups count as 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return as_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def mean(value: str) -> str:
    """Return the unrounded mean of the non-null values. ``avg`` would limit decimals to six places."""
    return ratio(f"sum({value})", f"count({value})")


def rounded_mean(total: str, count: str) -> str:
    """Return a decimal mean rounded as in SQL reports: to six places, then to two, with ties away from zero."""
    return f"CAST(round(round({total} / {count}, 6), 2) AS DECIMAL(10,2))"
