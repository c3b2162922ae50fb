"""Per-company multi-year summaries and revenue growth streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    regr_slope,
    struct,
    try_divide,
    when,
)

from peerworth.functions.metrics import statement_ratios
from peerworth.functions.numeric import positive_or_null
from peerworth.operators.frames import nullify_non_finite
from peerworth.operators.panel import latest_year_subquery, ticker_year_window
from peerworth.schemas import AMOUNT_COLUMNS, FINANCIALS
from peerworth.sources.database import Database

SUMMARY_YEARS = 5


def summarize_recent_years(
    financials: DataFrame, years: int = SUMMARY_YEARS
) -> DataFrame:
    """Compute each ticker's revenue CAGR, mean ROE, total FCF and margin trend over the table's latest years."""
    recent = financials.filter(
        col("fiscal_year") > latest_year_subquery(financials) - years
    )
    revenue_year = when(isnotnull("revenue"), col("fiscal_year"))
    growth_factor = positive_or_null(
        max_by("revenue", revenue_year)
    ) / positive_or_null(min_by("revenue", revenue_year))
    cagr_exponent = try_divide(lit(1), F.max(revenue_year) - F.min(revenue_year))
    return (
        nullify_non_finite(recent, AMOUNT_COLUMNS)
        .withColumns(statement_ratios())
        .groupBy("ticker")
        .agg(
            count("*").cast("int").alias("year_count"),
            ((F.pow(growth_factor, cagr_exponent) - 1) * 100).alias("revenue_cagr"),
            avg("roe").alias("mean_roe"),
            F.sum("fcf").alias("total_fcf"),
            regr_slope("ebitda_margin", "fiscal_year").alias("margin_slope"),
        )
    )


def compute_revenue_streaks(financials: DataFrame) -> DataFrame:
    """Compute each ticker's number of revenue growth years and its longest and current growth streaks.

    A missing year or revenue ends a streak. Ties for the longest streak go to the most recent one.
    """
    window = ticker_year_window()
    year = col("fiscal_year")
    revenue_grew = (lag(year).over(window) == year - 1) & (
        col("revenue") > lag("revenue").over(window)
    )
    last_reset_year = F.max(when(~col("rose"), year)).over(window)
    streak = col("run")
    longest_streak = F.max(streak)
    streak_end = max_by(when(streak > 0, year), struct(streak, year))
    return (
        nullify_non_finite(financials, ["revenue"])
        .withColumn("rose", coalesce(revenue_grew, lit(False)))
        .withColumn("run", year - last_reset_year)
        .withColumn(
            "current",
            when(year == latest_year_subquery(financials), streak).otherwise(0),
        )
        .groupBy("ticker")
        .agg(
            count_if("rose").cast("int").alias("growth_years"),
            longest_streak.alias("longest_run"),
            (streak_end - longest_streak + 1).alias("run_start"),
            streak_end.alias("run_end"),
            F.max("current").alias("current_run"),
        )
    )


def five_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's growth, ROE, margin trend and free cash flow over the last five fiscal years."""
    return summarize_recent_years(Database(spark, data_dir).read(FINANCIALS))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's longest and current streaks of year-over-year revenue growth."""
    return compute_revenue_streaks(Database(spark, data_dir).read(FINANCIALS))
