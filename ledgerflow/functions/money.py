"""Exact decimal arithmetic for money.

Averages and shares are rounded half away from zero to two places from the exact
quotient. Spark's decimal division keeps a limited number of places, so rounding
its result to two places would round twice. Here the quotient is formed on
integral DECIMAL(38,0) values with SQL ``div``, an exact integer division, and
rounded once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import MONEY, TOTAL

_INTEGRAL = "decimal(38,0)"


def to_cents(c: Column) -> Column:
    """A two-place money value as an integral DECIMAL(38,0) number of cents."""
    return (c.cast(TOTAL) * F.lit(100)).cast(_INTEGRAL)


def round_half_up_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for integral decimals, rounded half away from zero to an integer."""
    twice_num = (F.abs(num) * F.lit(2)).cast(_INTEGRAL)
    twice_den = (F.abs(den) * F.lit(2)).cast(_INTEGRAL)
    quotient = F.call_function("div", (twice_num + F.abs(den)).cast(_INTEGRAL), twice_den)
    sign = (F.signum(num) * F.signum(den)).cast("decimal(1,0)")
    return (quotient.cast(_INTEGRAL) * sign).cast(_INTEGRAL)


def _cents_to_money(cents: Column) -> Column:
    return (cents * F.lit(Decimal("0.01"))).cast(TOTAL)


def money_average(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 places, as DECIMAL(38,2).

    Null when ``count`` is 0 or ``total`` is null.
    """
    cents = round_half_up_ratio(to_cents(total), count.cast(_INTEGRAL))
    return F.when(count > 0, _cents_to_money(cents))


def money_share_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places, as DECIMAL(38,2).

    Null when ``whole`` is zero or null.
    """
    basis_points = round_half_up_ratio(to_cents(part) * F.lit(10000), to_cents(whole))
    return F.when(whole != 0, _cents_to_money(basis_points))


def net_amount(amount: Column, fee: Column) -> Column:
    """Amount less fee as DECIMAL(18,2); null when either is null; may be negative."""
    return (amount - fee).cast(MONEY)


def total(c: Column) -> Column:
    """Sum of a money column as DECIMAL(38,2); null when every value is null."""
    return F.sum(c).cast(TOTAL)
