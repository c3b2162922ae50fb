"""Approximate, sketch-based variants for peer groups that are too large to sort on every refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from peerworth.functions.scores import composite_score
from peerworth.operators.frames import to_long
from peerworth.operators.medians import quantile_grid
from peerworth.operators.panel import build_metric_panel, with_sector
from peerworth.operators.peers import build_peer_set
from peerworth.operators.percentiles import with_approx_percentiles
from peerworth.schemas import ALL_METRICS, PERCENTILE_COLUMNS, RANKED_METRICS
from peerworth.sources.database import read_fundamentals

BAND_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
_BAND_ACCURACY = 500


def compute_quantile_bands(panel: DataFrame) -> DataFrame:
    """Compute five approximate quantiles of each metric per sector and year, with at most 0.2% rank error."""
    probabilities = list(BAND_QUANTILES.values())
    quantiles = panel.groupBy("sector", "fiscal_year").agg(
        *(count(name).alias(f"{name}_count") for name in ALL_METRICS),
        *(
            quantile_grid(name, probabilities, _BAND_ACCURACY).alias(name)
            for name in ALL_METRICS
        ),
    )
    columns_by_metric = {
        name: {"value_count": f"{name}_count"}
        | {label: col(name)[index] for index, label in enumerate(BAND_QUANTILES)}
        for name in ALL_METRICS
    }
    bands = to_long(quantiles, ["sector", "fiscal_year"], "metric", columns_by_metric)
    return bands.filter(col("value_count") > 0)


def compute_approx_scores(peers: DataFrame) -> DataFrame:
    """Compute approximate percentiles, accurate to half a point, and the resulting composite score."""
    metrics = peers.select("ticker", "sector", *RANKED_METRICS)
    estimates = with_approx_percentiles(metrics, ["sector"], RANKED_METRICS)
    return estimates.select(
        "ticker",
        "sector",
        *PERCENTILE_COLUMNS,
        composite_score().alias("composite_score"),
    )


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's distribution per sector and year, as quantile bands for charts."""
    companies, financials, market_data = read_fundamentals(spark, data_dir)
    return compute_quantile_bands(
        with_sector(build_metric_panel(financials, market_data), companies)
    )


def approx_valuation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every company's percentiles and score without sorting its sector."""
    return compute_approx_scores(build_peer_set(*read_fundamentals(spark, data_dir)))
