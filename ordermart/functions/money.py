"""Money that adds up to the cent.

Amounts are stored as doubles, but summing doubles is order dependent, so two
runs over the same data could differ in the last bits. Sums therefore go
through whole cents held in a long: exact, associative, and still a primitive
that whole-stage codegen aggregates without boxing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """An amount as whole cents (half up)."""
    return F.round(_col(amount) * F.lit(100)).cast("long")


def from_cents(total: Column | str) -> Column:
    """Whole cents back to a double amount."""
    return _col(total).cast("double") / F.lit(100.0)


def money_sum(amount: Column | str) -> Column:
    """Aggregate: sum of amounts, exact to the cent; NULL when every input is NULL."""
    return from_cents(F.sum(cents(amount)))


def round_half_up_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed on integers.

    Rounding the double quotient would misround ties such as 201 / 200, whose
    binary value lies just below 1.005. With integers the tie is exact:
    floor((2 * 10^p * |a| + n) / (2 * n)) / 10^p, signed like a.
    NULL when the denominator is NULL or zero.
    """
    a = _col(numerator).cast("long")
    n = _col(denominator).cast("long")
    scale = 10**places
    scaled = F.lit(2 * scale) * F.abs(a) + n
    divisor = F.lit(2) * n
    # integer floor division: the difference is an exact multiple of the divisor
    whole = (scaled - scaled % divisor) / divisor
    rounded = F.round(whole) / F.lit(float(scale))
    return F.when(n.isNull() | (n == 0), F.lit(None).cast("double")).otherwise(F.signum(a) * rounded)
