"""Financial metric expressions over the standard statement and quote columns.

A null operand or a zero divisor yields null. Negative results are preserved, and values are not rounded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide

from peerworth.functions.numeric import null_if_zero, percent


def free_cash_flow() -> Column:
    """Return operating cash flow minus capital expenditure."""
    return col("operating_cash_flow") - col("capex")


def earnings_per_share() -> Column:
    """Return net income per outstanding share."""
    return try_divide("net_income", "shares_outstanding")


def enterprise_value() -> Column:
    """Return market capitalisation plus net debt."""
    return col("market_cap") + col("total_debt") - col("cash_and_equiv")


def price_to_earnings() -> Column:
    """Return P/E, computed from the share price rather than the market capitalisation."""
    return try_divide("price", earnings_per_share())


def price_to_book() -> Column:
    """Return market capitalisation divided by the book value of equity."""
    return try_divide("market_cap", "total_equity")


def statement_ratios() -> dict[str, Column]:
    """Return the metrics computed from a single statement. ROE and ROA use same-year balances."""
    return {
        "ebitda_margin": percent("ebitda", "revenue"),
        "net_margin": percent("net_income", "revenue"),
        "roe": percent("net_income", "total_equity"),
        "roa": percent("net_income", "total_assets"),
        "debt_to_equity": try_divide("total_debt", "total_equity"),
        "current_ratio": try_divide("current_assets", "current_liabilities"),
        "fcf": free_cash_flow(),
    }


def valuation_multiples() -> dict[str, Column]:
    """Return the metrics that require both a quote and a statement."""
    return {
        "pe_ratio": price_to_earnings(),
        "ev_ebitda": try_divide(enterprise_value(), "ebitda"),
        "pb_ratio": price_to_book(),
        "fcf_yield": percent(free_cash_flow(), "market_cap"),
    }


def implied_market_cap() -> Column:
    """Derive market capitalisation from P/E and net income, for reports without quote data."""
    return null_if_zero("net_income") * null_if_zero("pe_ratio")
