"""Rounding and exact aggregation.

Row values are doubles rounded by scaling, rounding half to even with ``rint``
and unscaling.  Aggregates must not depend on how rows are split into
partitions, so sums and means work on exact integers (cents) instead of adding
doubles: the result is the same on 8 cores or 8,000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round half to even to 2 decimals; ``-0.0`` becomes ``0.0``."""
    return F.rint(_col(c) * 100.0) / 100.0 + 0.0


def r1(c: Column | str) -> Column:
    """Round half to even to 1 decimal; ``-0.0`` becomes ``0.0``."""
    return F.rint(_col(c) * 10.0) / 10.0 + 0.0


def nz(c: Column | str) -> Column:
    """A zero denominator becomes 1 (not null): one conversion without a click is a 100% rate."""
    c = _col(c)
    return F.when(c == 0, F.lit(1)).otherwise(c)


def cents(c: Column | str) -> Column:
    """A value that prints with at most two decimals, as an exact count of hundredths."""
    return F.rint(_col(c) * 100.0).cast("long")


def sum_int(c: Column | str) -> Column:
    """Sum of the non-null integers; 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("long"))


def sum2(c: Column | str) -> Column:
    """Exact sum of two-decimal values, as a double; 0 when there are none."""
    return F.coalesce(F.sum(cents(c)), F.lit(0).cast("long")) / 100.0 + 0.0


def round_ratio_half_even(s: Column, n: Column) -> Column:
    """Integer nearest to s / n (longs, n > 0), ties to even, computed without floating point."""
    r = F.pmod(s, n)
    q = F.call_function("div", s - r, n)  # "/" is floating point and off by one for long sums
    twice = r * 2
    return (
        F.when(twice > n, q + 1)
        .when((twice == n) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


# Exact decimal type for values of unknown precision (engagement scores) and their sums: a double
# of at most 1 prints with 17 digits or so, and sums keep 20 digits before the point.
FINE = "decimal(38,18)"


def round_decimal_percent_half_even(total: Column, n: Column) -> Column:
    """Integer nearest to 100 * total / n, ties to even, for an exact decimal total and a long n > 0.
    The whole part is taken off before scaling, so no step runs out of digits or rounds before the
    comparison that decides the result."""
    total = total.cast("decimal(37,18)")
    whole = F.call_function("div", total, n)  # truncated toward zero
    rest = (total - (whole * n).cast("decimal(37,18)")).cast("decimal(32,18)") * 100  # |rest| < 100 n
    part = F.call_function("div", rest, n)
    q = whole * 100 + part
    twice = F.abs(rest - (part * n).cast("decimal(32,18)")) * 2
    step = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1))
    return (
        F.when(twice > n, q + step)
        .when((twice == n) & (F.pmod(q, F.lit(2)) == 1), q + step)
        .otherwise(q)
    )


def mean2(c: Column | str, precise: bool = False) -> Column:
    """Mean of the non-null values rounded half to even to 2 decimals; null when there are none.

    With ``precise=False`` the values must print with at most two decimals and are
    summed as exact cents.  With ``precise=True`` each value is taken as the decimal
    it prints as (18 decimals kept) and summed as a decimal.
    """
    c = _col(c)
    n = F.count(c)
    if not precise:
        s = F.sum(cents(c))
        return F.when(n > 0, round_ratio_half_even(s, n) / 100.0 + 0.0)
    return F.when(n > 0, fine_mean2(F.sum(c.cast(FINE)), n))


def fine_mean2(total: Column, n: Column) -> Column:
    """Half-even 2-decimal mean from an exact decimal sum and a positive count, as a double."""
    return round_decimal_percent_half_even(total, n) / 100.0 + 0.0


def mean_exact(c: Column | str) -> Column:
    """Unrounded mean of two-decimal values: the double nearest to the exact decimal mean."""
    c = _col(c)
    n = F.count(c)
    return F.when(n > 0, F.sum(cents(c)).cast("double") / (n.cast("double") * 100.0))
