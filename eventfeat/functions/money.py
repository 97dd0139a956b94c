"""Masked monetary amounts. Inputs store log5(1 + amount), so unmask values before summing."""

from __future__ import annotations

from eventfeat.functions import Sql

MASK_BASE = 5


def unmask(masked: Sql, base: int = MASK_BASE) -> Sql:
    """Return `base ** masked - 1` rounded half to even; null on null, NaN or bigint overflow."""
    return f"try_cast(rint(pow({base}, {masked}) - 1) AS bigint)"


def unmask_or_zero(masked: Sql, base: int = MASK_BASE) -> Sql:
    """Like `unmask`, but return 0 for values that cannot be decoded."""
    return f"coalesce({unmask(masked, base)}, 0)"


def mask(amount: Sql, base: int = MASK_BASE) -> Sql:
    """Convert an amount to the masked log scale used for labels and predictions."""
    return f"log({base}, 1 + ({amount}))"
