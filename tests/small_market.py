"""A synthetic market dataset small enough to verify valuations by hand.

A1 and A2 tie on every metric, and A2 is missing a fiscal year. A3 has negative net income. A4 has no
quote, a single fiscal year and zero current liabilities. B1 is the only company in its sector and has
one null revenue. C1 has stale statements, D1 has no statements, and ZZ has no company row.
"""

from datetime import date

DEFAULT_STATEMENT_AMOUNTS = {
    "revenue": 100.0,
    "ebitda": 20.0,
    "ebit": 15.0,
    "net_income": 10.0,
    "total_assets": 200.0,
    "total_equity": 100.0,
    "total_debt": 50.0,
    "cash_and_equiv": 10.0,
    "current_assets": 60.0,
    "current_liabilities": 30.0,
    "capex": 5.0,
    "operating_cash_flow": 15.0,
    "shares_outstanding": 10.0,
}


def make_company(ticker: str, name: str, sector: str, **overrides: str) -> dict:
    return {
        "ticker": ticker,
        "name": name,
        "sector": sector,
        "country": "India",
    } | overrides


def make_statement(ticker: str, year: int, **overrides: float | None) -> dict:
    return (
        {"ticker": ticker, "fiscal_year": year} | DEFAULT_STATEMENT_AMOUNTS | overrides
    )


def make_quote(ticker: str, price: float) -> dict:
    return {
        "ticker": ticker,
        "price": price,
        "market_cap": 10 * price,
        "as_of_date": date(2026, 1, 31),
    }


TABLES = {
    "companies": [
        make_company("A1", "Alpha One", "X"),
        make_company("A2", "Alpha Two", "X"),
        make_company("A3", "Loss 100% Co", "X"),
        make_company("A4", "No Quote", "X"),
        make_company("B1", "Solo", "Y"),
        make_company("C1", "Stale", "Z"),
        make_company("D1", "Unreported", "Z"),
    ],
    "financials": [
        make_statement("A1", 2024),
        make_statement("A1", 2025, revenue=125, ebitda=25, ebit=20),
        make_statement("A2", 2023),
        make_statement("A2", 2025, revenue=125, ebitda=25, ebit=20),
        make_statement("A3", 2024, revenue=200),
        make_statement(
            "A3", 2025, ebitda=5, ebit=-5, net_income=-10, operating_cash_flow=0
        ),
        make_statement(
            "A4", 2025, ebitda=40, ebit=30, net_income=20, current_liabilities=0
        ),
        make_statement("B1", 2023),
        make_statement("B1", 2024, revenue=None),
        make_statement("B1", 2025, revenue=150, ebitda=30, ebit=20, net_income=15),
        make_statement("C1", 2024),
        make_statement("ZZ", 2025),
    ],
    "market_data": [
        make_quote(*pair)
        for pair in {"A1": 20, "A2": 20, "A3": 10, "B1": 30, "C1": 20, "ZZ": 20}.items()
    ],
}
