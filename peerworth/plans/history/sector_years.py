"""Yearly sector benchmarks and year-over-year quintile transitions within sectors."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct

from peerworth.functions.numeric import round_half_even
from peerworth.operators.medians import summarize, unpivot_summary
from peerworth.operators.ordered import with_rank
from peerworth.operators.panel import (
    with_sector,
    compute_yearly_metrics,
    ticker_year_window,
)
from peerworth.operators.percentiles import rank_bucket
from peerworth.schemas import (
    INT,
    LONG,
    STATEMENT_KEY,
    TEXT,
    YEARLY_RATIOS,
    Table,
    double_columns,
)
from peerworth.scratch import materialize
from peerworth.sources.database import get_output_database, read_fundamentals
from peerworth.sources.partitioned import get_partition_values

SECTOR_YEAR_KEY = ("fiscal_year", "sector")
BENCHMARK_HISTORY = Table(
    "benchmark_history",
    {"fiscal_year": INT, "sector": TEXT, "metric": TEXT, "value_count": LONG}
    | double_columns("mean_value", "median_value"),
    key=(*SECTOR_YEAR_KEY, "metric"),
)


def compute_yearly_benchmarks(
    companies: DataFrame, financials: DataFrame, years: Collection[int]
) -> DataFrame:
    """Compute sector means and medians for the given years. Growth metrics still use earlier years."""
    year = col("fiscal_year")
    metrics = compute_yearly_metrics(financials.filter(year <= max(years))).filter(
        year.isin(list(years))
    )
    peers = materialize(
        with_sector(metrics, companies).select(*SECTOR_YEAR_KEY, *YEARLY_RATIOS)
    )
    history = unpivot_summary(
        summarize(peers, SECTOR_YEAR_KEY, YEARLY_RATIOS), SECTOR_YEAR_KEY, YEARLY_RATIOS
    )
    return history.withColumns(
        {name: round_half_even(name, 2) for name in ("mean_value", "median_value")}
    )


def count_quintile_transitions(
    companies: DataFrame, financials: DataFrame
) -> DataFrame:
    """Count each sector's transitions between ROE quintiles in consecutive years."""
    yearly_roe = (
        compute_yearly_metrics(financials).select(*STATEMENT_KEY, "roe").dropna()
    )
    ranked = with_rank(
        with_sector(yearly_roe, companies), SECTOR_YEAR_KEY, "roe", ["ticker"]
    )
    previous = lag(struct("fiscal_year", "to_quintile")).over(ticker_year_window())
    from_quintile_window = Window.partitionBy("sector", "from_quintile")
    return (
        ranked.select(*STATEMENT_KEY, "sector", rank_bucket(5).alias("to_quintile"))
        .withColumn("before", previous)
        .filter(col("before.fiscal_year") == col("fiscal_year") - 1)
        .groupBy(
            "sector", col("before.to_quintile").alias("from_quintile"), "to_quintile"
        )
        .agg(count("*").alias("move_count"))
        .withColumn(
            "share", col("move_count") / F.sum("move_count").over(from_quintile_window)
        )
    )


def backfill_benchmark_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write sector benchmarks partitioned by fiscal year, for the given years or by default the missing ones."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    history = get_output_database(spark, output_dir).partitioned(
        BENCHMARK_HISTORY, "fiscal_year"
    )
    if years is None:
        years = set(get_partition_values(financials, "fiscal_year")).difference(
            history.partitions()
        )
    if years:
        history.replace_partitions(
            materialize(compute_yearly_benchmarks(companies, financials, years)),
            covered=years,
        )
    return history.read()


def quality_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how companies move between their sector's return-on-equity quintiles from year to year."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return count_quintile_transitions(companies, financials)
