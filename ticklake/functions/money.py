"""Exact money arithmetic in whole cents.

Prices carry two decimals. Summing them as doubles makes half-cent ties
depend on summation order, so measures are computed on integer cents and
only turned into doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Amounts below this many cents are whole cents without loss in a double.
EXACT_CENTS = 9_000_000_000_000_000


def cents(price: Column) -> Column:
    """Price in whole cents, rounded half away from zero; null for a price too large to have exact cents."""
    return F.when(price * 100 < EXACT_CENTS, F.round(price * 100).cast("decimal(16,0)"))


def beyond_cents(price: Column) -> Column:
    """The price where ``cents`` has none, else null."""
    return F.when(price * 100 >= EXACT_CENTS, price)


def half_up_mean(total: Column, count: Column) -> Column:
    """Mean of non-negative whole numbers rounded half up, by whole-number division."""
    return F.call_function("div", total * 2 + count, count * 2)


def cents_to_amount(c: Column) -> Column:
    """Whole cents back to a currency amount as a double."""
    return c.cast("double") / 100
