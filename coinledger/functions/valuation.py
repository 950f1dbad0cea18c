"""The four valuation formulas as column expressions.

They work on any frame holding their inputs: a daily series, a cohort series
or a single row built in a test.
"""

from __future__ import annotations

from pyspark.sql import Column

from coinledger.functions import decimals as D


def market_cap(circulating_supply: Column, spot_price: Column) -> Column:
    """Supply times spot price, exact (16 places)."""
    return D.usd(circulating_supply, spot_price)


def mvrv(market_cap_usd: Column, realized_cap_usd: Column) -> Column:
    """Market value to realized value; NULL when realized cap is 0."""
    return D.ratio(market_cap_usd, realized_cap_usd)


def nupl(market_cap_usd: Column, realized_cap_usd: Column) -> Column:
    """Net unrealized profit/loss, (market - realized) / market; NULL when market cap is 0."""
    return D.ratio(D.difference(market_cap_usd, realized_cap_usd), market_cap_usd)


def sopr(realized_value_spent: Column, original_basis_spent: Column) -> Column:
    """Spent output profit ratio, a ratio of sums; NULL when the basis is 0."""
    return D.ratio(realized_value_spent, original_basis_spent)
