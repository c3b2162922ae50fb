"""Metrics over the panel of annual statements.

A ticker has at most one statement per fiscal year, so windows partitioned by ticker stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, max_by, when

from peerworth.functions.metrics import statement_ratios, valuation_multiples
from peerworth.functions.numeric import finite_or_null, percent_change
from peerworth.operators.frames import nullify_non_finite
from peerworth.schemas import AMOUNT_COLUMNS, FINANCIALS, MULTIPLES, YEARLY_RATIOS

QUOTE_AMOUNTS = ("price", "market_cap")
PANEL_COLUMNS = (*FINANCIALS.columns, *YEARLY_RATIOS, "fcf", *MULTIPLES)


def ticker_year_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending fiscal year."""
    return Window.partitionBy("ticker").orderBy("fiscal_year")


def latest_year_subquery(financials: DataFrame) -> Column:
    """Return a scalar subquery for the latest fiscal year in the table."""
    return financials.agg(F.max("fiscal_year")).scalar()


def get_latest_year_statements(financials: DataFrame) -> DataFrame:
    """Return the statements for the table's latest fiscal year, with non-finite amounts set to null."""
    return nullify_non_finite(
        financials.filter(col("fiscal_year") == latest_year_subquery(financials)),
        AMOUNT_COLUMNS,
    )


def get_latest_row_per_ticker(panel: DataFrame) -> DataFrame:
    """Return the latest row for each ticker, even if it predates the table's latest fiscal year."""
    with_next_year_df = panel.withColumn(
        "_next_year", lead("fiscal_year").over(ticker_year_window())
    )
    return with_next_year_df.filter(col("_next_year").isNull()).drop("_next_year")


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's sector, dropping tickers with no matching company row."""
    return df.join(companies.select("ticker", "sector"), "ticker")


def select_quote_amounts(market_data: DataFrame) -> DataFrame:
    """Select each ticker's price and market cap, with non-finite values set to null."""
    return nullify_non_finite(
        market_data.select("ticker", *QUOTE_AMOUNTS), QUOTE_AMOUNTS
    )


def compute_yearly_metrics(
    financials: DataFrame, fill_revenue: bool = True
) -> DataFrame:
    """Add the eight metrics that do not require a quote to every statement.

    Growth is measured against the ticker's previous row, even across a missing year. With
    ``fill_revenue``, missing revenue is forward-filled; otherwise it yields null growth for both that
    row and the next.
    """
    ticker_window = ticker_year_window()
    if fill_revenue:
        prior_years_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
        growth = _forward_filled_growth(
            last("revenue", ignorenulls=True).over(prior_years_window)
        )
    else:
        growth = percent_change("revenue", lag("revenue").over(ticker_window))
    return nullify_non_finite(financials, AMOUNT_COLUMNS).withColumns(
        {"revenue_growth": growth} | statement_ratios()
    )


def _forward_filled_growth(last_known_revenue: Column) -> Column:
    return percent_change(coalesce("revenue", last_known_revenue), last_known_revenue)


def build_metric_panel(
    financials: DataFrame,
    market_data: DataFrame,
    fill_revenue: bool = True,
    quoted_year: int | None = None,
) -> DataFrame:
    """Return every statement with all twelve metrics.

    Quotes apply to a single fiscal year: ``quoted_year`` if given, otherwise the latest. The join
    reuses the partitioning of the growth window, so the statements are shuffled only once.
    """
    is_quoted_year = col("fiscal_year") == (
        latest_year_subquery(financials) if quoted_year is None else quoted_year
    )
    return (
        compute_yearly_metrics(financials, fill_revenue)
        .join(select_quote_amounts(market_data), "ticker", "left")
        .withColumns({name: when(is_quoted_year, col(name)) for name in QUOTE_AMOUNTS})
        .withColumns(valuation_multiples())
        .select(*PANEL_COLUMNS)
    )


def compute_latest_year_metrics(financials: DataFrame) -> DataFrame:
    """Return the latest-year rows of ``compute_yearly_metrics`` without shuffling the rest of the panel.

    Prior years contribute only the last known revenue per ticker, which is aggregated before the join.
    """
    is_prior_year = col("fiscal_year") < latest_year_subquery(financials)
    prior_revenue_df = (
        financials.filter(is_prior_year & finite_or_null("revenue").isNotNull())
        .groupBy("ticker")
        .agg(max_by("revenue", "fiscal_year").alias("_last_known"))
    )
    return (
        get_latest_year_statements(financials)
        .join(prior_revenue_df, "ticker", "left")
        .withColumns(
            {"revenue_growth": _forward_filled_growth(col("_last_known"))}
            | statement_ratios()
        )
        .drop("_last_known")
    )
