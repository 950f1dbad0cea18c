"""Exact decimal arithmetic within Spark's 38-digit decimals.

Spark widens decimal products and quotients and, past 38 digits, silently
drops fractional places (``decimal(24,8) * decimal(24,8)`` keeps only 6).
These helpers narrow operands first so that products stay exact, and compute
ratios to 12 places with a single half-up rounding.

Bounds implied by the narrowing: a price below 10^11 USD per coin, and USD
products and their sums below 10^21.
In ANSI mode a value outside those bounds raises instead of losing digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COINS = T.DecimalType(18, 8)
PRICE = T.DecimalType(19, 8)
# Exact product of COINS and PRICE, and the type sums of such products keep.
USD16 = T.DecimalType(38, 16)
# Wide enough to add amounts over the whole chain.
COIN_SUM = T.DecimalType(38, 8)
# Amounts below this are narrow enough for one exact product.
_LARGE = Decimal(10) ** 9


def coins(c: Column) -> Column:
    """Amount narrowed for exact multiplication."""
    return c.cast(COINS)


def price(c: Column) -> Column:
    """Price narrowed for exact multiplication."""
    return c.cast(PRICE)


def usd(amount: Column, unit_price: Column) -> Column:
    """Exact ``amount * unit_price`` as ``decimal(38,16)``.

    An amount too large for one exact product is split into a multiple of
    ``_LARGE`` and a rest, and both parts are multiplied.
    """
    wide, unit = amount.cast(T.DecimalType(24, 8)), price(unit_price)
    rest = wide % F.lit(_LARGE)
    multiple = ((wide - rest) * F.lit(1 / _LARGE)).cast(T.DecimalType(7, 0))
    high = (multiple * unit * F.lit(_LARGE)).cast(T.DecimalType(37, 16))
    split = high + (coins(rest) * unit).cast(T.DecimalType(37, 16))
    return F.when(F.abs(wide) < F.lit(_LARGE), coins(wide) * unit).otherwise(split).cast(USD16)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to 12 places; NULL on a zero divisor.

    Spark keeps at most 6 places in a quotient this wide, so the numerator is
    scaled by 10^6 first (exactly: 16 places become 10), the quotient is
    rounded once to 6 places, and the result is shifted back by 10^-6.
    """
    scaled = numerator.cast(T.DecimalType(36, 16)) * F.lit(Decimal("1000000"))
    quotient = F.try_divide(scaled, denominator.cast(USD16)).cast(T.DecimalType(30, 6))
    return (quotient * F.lit(Decimal("0.000001"))).cast(T.DecimalType(24, 12))


def difference(a: Column, b: Column) -> Column:
    """Exact ``a - b`` of two 16-place USD values, kept at 16 places."""
    return a.cast(T.DecimalType(37, 16)) - b.cast(T.DecimalType(37, 16))


def round_to(c: Column, dtype: T.DecimalType) -> Column:
    """Round half-up once to the stored type."""
    return c.cast(dtype)


def zero(dtype: T.DecimalType) -> Column:
    return F.lit(Decimal(0)).cast(dtype)
