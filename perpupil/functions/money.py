"""Monetary arithmetic. Transaction amounts stay exact decimals; only allocated shares are doubles."""

from __future__ import annotations

MONEY_TYPE = "DECIMAL(18,2)"
ZERO_MONEY = f"CAST(0 AS {MONEY_TYPE})"


def as_money(amount: str) -> str:
    """Cast an exact amount back to the money type."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def money_sum(amount: str, where: str | None = None) -> str:
    """Build an aggregate for the exact sum of the rows that match ``where``; null if there are none."""
    return as_money(f"sum(IF({where}, {amount}, NULL))" if where else f"sum({amount})")


def money_sum_or_zero(amount: str, where: str | None = None) -> str:
    """Build an aggregate like :func:`money_sum` that returns 0 if no rows match."""
    return f"coalesce({money_sum(amount, where)}, {ZERO_MONEY})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if either operand is null or the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def amounts_reconcile(booked: str, allocated: str) -> str:
    """Check whether the allocated total matches the booked amount to within half a currency unit."""
    return f"abs({booked} - {allocated}) < 0.5"
