"""Exact money arithmetic and half-up rounding.

Money is ``decimal(18,2)`` and is summed as decimal, so totals are exact at
any row count.  Means and percentages are rounded half up to two places in
integer arithmetic on cents, which avoids the double rounding that
``round(avg(x), 2)`` can suffer (``avg`` first rounds to six places).  Only
the final value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A two-place decimal amount as double (exact for amounts below 2**53 cents)."""
    return _col(c).cast("double")


def _div_half_up(num: Column, den: Column) -> Column:
    """round(num / den) half up for num >= 0, den > 0, in integers; null if den is 0.

    ``n - pmod(n, d)`` is an exact multiple of ``d``, so the decimal division
    that follows is exact and the result is ``floor(n / d)``.
    """
    n = (num * 2 + den).cast(_CENTS)
    d = (den * 2).cast(_CENTS)
    return F.when(den > 0, ((n - F.pmod(n, d)) / d).cast(_CENTS))


def mean_half_up(total: str | Column, count: str | Column) -> Column:
    """Mean of non-negative two-place amounts, rounded half up to two places.

    ``total`` is the exact decimal sum and ``count`` the number of values.
    """
    cents = (_col(total) * 100).cast(_CENTS)
    return (_div_half_up(cents, _col(count).cast(_CENTS)) / 100).cast("double")


def ratio_pct_half_up(part: str | Column, whole: str | Column, scale: int = 100) -> Column:
    """``part * scale / whole`` rounded half up to two places, for non-negative inputs.

    Inputs may be counts or two-place decimals; null when ``whole`` is 0.
    """
    p = (_col(part) * 100).cast(_CENTS)
    w = (_col(whole) * 100).cast(_CENTS)
    return (_div_half_up(p * (scale * 100), w) / 100).cast("double")


def ratio_pct_half_even(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole`` rounded half to even to two places, for counts >= 0.

    Exact: the quotient and remainder are integers, so a tie such as
    1.225 is recognised as a tie (and goes to 1.22).  Null when ``whole`` is 0.
    """
    num = _col(part).cast(_CENTS) * 10000
    den = _col(whole).cast(_CENTS)
    rem = F.pmod(num, den)
    q = ((num - rem) / den).cast(_CENTS)
    up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(den > 0, (rounded / 100).cast("double"))
