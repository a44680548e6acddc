"""Money arithmetic that stays exact in cents.

Amounts arrive as integer cents and leave as dollars in ``double`` columns.
Two rules keep results reproducible on any partitioning:

* rounding takes the double nearest ``x * 10^n``, rounds halves away from
  zero and divides back, so ``549.90 / 12`` gives ``45.83``;
* sums are taken over ``long`` cents and divided by 100 once, so the order in
  which partitions are combined cannot leave floating-point residue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    scale = float(10**places)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def cents_to_dollars(c: Column | str, places: int = 2) -> Column:
    """Integer cents to rounded dollars."""
    return round_half_away(_col(c).cast("double") / F.lit(100.0), places)


def monthly_amount(amount: Column | str, period: Column | str) -> Column:
    """Monthly recurring amount: annual prices spread over 12 months.

    Only the exact period ``annual`` is divided; any other value, NULL
    included, passes the amount through.
    """
    amount = _col(amount)
    return F.when(_col(period) == F.lit("annual"), round_half_away(amount / F.lit(12.0), 2)).otherwise(
        amount
    )


def cents(x: Column | str) -> Column:
    """A dollar double as ``long`` cents (nearest cent, halves away from zero)."""
    return F.round(_col(x).cast("double") * F.lit(100.0), 0).cast("long")


def from_cents(c: Column | str) -> Column:
    """``long`` cents back to a dollar double."""
    return _col(c).cast("double") / F.lit(100.0)


def money_sum(x: Column | str) -> Column:
    """Exact sum of dollar amounts: summed as cents, divided once."""
    return from_cents(F.sum(cents(x)))
