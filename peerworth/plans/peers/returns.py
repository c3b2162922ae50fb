"""DuPont decomposition of each company's return on equity relative to its sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, when

from peerworth.functions.numeric import positive_or_null
from peerworth.operators.frames import with_group_aggregates
from peerworth.operators.medians import summarize
from peerworth.operators.panel import get_latest_year_statements, with_sector
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

# (numerator, denominator) of the three ratios whose product is the return on equity.
ROE_FACTORS = {
    "margin": ("net_income", "revenue"),
    "turnover": ("revenue", "total_assets"),
    "leverage": ("total_assets", "total_equity"),
}


def decompose_roe(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute each profitable peer's three DuPont factors and their ratios to the sector medians.

    ``strongest_factor`` is the factor with the highest ratio. Ties prefer margin, then turnover.
    """
    factors = [
        (positive_or_null(numerator) / positive_or_null(denominator)).alias(name)
        for name, (numerator, denominator) in ROE_FACTORS.items()
    ]
    statements = with_sector(get_latest_year_statements(financials), companies)
    peers = materialize(statements.select("ticker", "sector", *factors).dropna())
    medians = summarize(peers, ["sector"], list(ROE_FACTORS))
    ratios_to_median = {name: col(name) / col(f"{name}_median") for name in ROE_FACTORS}
    max_ratio = greatest(*ratios_to_median.values())
    return with_group_aggregates(peers, medians, ["sector"]).select(
        *peers.columns,
        *(ratio.alias(f"{name}_vs_sector") for name, ratio in ratios_to_median.items()),
        coalesce(
            *(
                when(ratio == max_ratio, name)
                for name, ratio in ratios_to_median.items()
            )
        ).alias("strongest_factor"),
    )


def roe_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose return on equity into margin, turnover and leverage to identify debt-driven returns."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return decompose_roe(companies, financials)
