"""Data coverage summaries for the report header and its sector filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from peerworth.operators.frames import union_all
from peerworth.operators.panel import get_latest_year_statements
from peerworth.sources.database import read_fundamentals

_SUMMARY_COLUMNS = (
    "company_count",
    "statement_count",
    "quote_count",
    "sector_count",
    "reporting_tickers",
    "year_count",
    "first_year",
    "latest_year",
    "as_of_date",
    "default_ticker",
)


def summarize_coverage(
    companies: DataFrame, financials: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Return a single row with counts, the fiscal year range, the latest quote date and the default ticker."""
    aggregates = [
        companies.agg(
            count("*").alias("company_count"),
            count_distinct("sector").alias("sector_count"),
        ),
        companies.agg(F.min("ticker").alias("default_ticker")),
        financials.agg(count_distinct("ticker").alias("reporting_tickers")),
        financials.agg(
            count("*").alias("statement_count"),
            count_distinct("fiscal_year").alias("year_count"),
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("latest_year"),
        ),
        market_data.agg(
            count("*").alias("quote_count"), F.max("as_of_date").alias("as_of_date")
        ),
    ]
    return union_all(aggregates).agg(
        *(F.max(name).alias(name) for name in _SUMMARY_COLUMNS)
    )


def summarize_sectors(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Count companies, current peers and industries per sector label, without normalizing spellings."""
    latest_statements = get_latest_year_statements(financials).select(
        "ticker", "fiscal_year"
    )
    return (
        companies.join(latest_statements, "ticker", "left")
        .groupBy("sector")
        .agg(
            count("*").alias("company_count"),
            count("fiscal_year").alias("peer_count"),
            count_distinct("industry").alias("industry_count"),
            F.min("ticker").alias("first_ticker"),
        )
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data coverage in one row: counts, years, quote date and default company."""
    return summarize_coverage(*read_fundamentals(spark, data_dir))


def sector_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sectors available as report filters, with their sizes."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return summarize_sectors(companies, financials)
