"""Peer group membership, benchmarks and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from peerworth.functions.metrics import valuation_multiples
from peerworth.functions.numeric import round_half_even
from peerworth.functions.scores import composite_score
from peerworth.operators.medians import summarize
from peerworth.operators.panel import compute_latest_year_metrics, select_quote_amounts
from peerworth.operators.percentiles import with_percentiles
from peerworth.schemas import BENCHMARKED_METRICS, PERCENTILE_COLUMNS, RANKED_METRICS
from peerworth.scratch import materialize


def build_peer_set(
    companies: DataFrame, financials: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Return one row per company with its attributes, latest-year statement, quote and metrics.

    Companies that did not report in the latest year and tickers with no company row are excluded.
    """
    return (
        compute_latest_year_metrics(financials)
        .join(companies, "ticker")
        .join(select_quote_amounts(market_data), "ticker", "left")
        .withColumns(valuation_multiples())
    )


def materialize_peer_metrics(
    companies: DataFrame,
    financials: DataFrame,
    market_data: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Materialize each peer's sector, benchmarked metrics and ``keep`` columns for reuse."""
    peers = build_peer_set(companies, financials, market_data)
    return materialize(peers.select("ticker", "sector", *BENCHMARKED_METRICS, *keep))


def benchmarks(
    peers: DataFrame,
    by: Sequence[str] = ("sector",),
    metrics: Sequence[str] = BENCHMARKED_METRICS,
) -> DataFrame:
    """Return the unweighted mean and exact median of each metric per group, rounded to two decimals."""
    summary_df = summarize(peers, by, metrics)
    statistic_cols = [
        f"{metric}_{statistic}"
        for metric in metrics
        for statistic in ("mean", "median")
    ]
    return summary_df.select(
        *by, *(round_half_even(name, 2).alias(name) for name in statistic_cols)
    )


def compute_group_means(
    peers: DataFrame,
    by: Sequence[str] = ("sector",),
    metrics: Sequence[str] = BENCHMARKED_METRICS,
) -> DataFrame:
    """Compute only the mean columns of ``benchmarks``, in a single aggregation."""
    return peers.groupBy(*by).agg(
        *(round_half_even(avg(name), 2).alias(f"{name}_mean") for name in metrics)
    )


def score_peers(
    peers: DataFrame, by: Sequence[str] = ("sector",), keep: Sequence[str] = ()
) -> DataFrame:
    """Return each peer's nine ranked metrics, their within-group percentiles and the composite score.

    Apart from the ticker and grouping columns, other columns are dropped unless listed in ``keep``.
    """
    columns = dict.fromkeys(["ticker", *by, *RANKED_METRICS, *keep])
    percentiles_df = with_percentiles(peers.select(*columns), by, RANKED_METRICS)
    return percentiles_df.withColumn("composite_score", composite_score())


def filter_complete_profiles(valuation: DataFrame) -> DataFrame:
    """Return the scored peers that have all nine percentiles."""
    return valuation.dropna(subset=list(PERCENTILE_COLUMNS))


def deduplicate_peer_lists(peer_lists: DataFrame) -> DataFrame:
    """Return the distinct, non-null (list_id, ticker) pairs in the analysts' peer lists."""
    return peer_lists.select("list_id", "ticker").dropna().distinct()
