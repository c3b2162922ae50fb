"""Nearest-neighbour search for comparable companies, by revenue or by percentile profile."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
    transform,
)

from peerworth.functions.numeric import is_positive
from peerworth.operators.frames import top_n_per_group
from peerworth.operators.neighbours import find_nearest_neighbours
from peerworth.operators.ordered import with_bounded_window
from peerworth.operators.panel import get_latest_year_statements, with_sector
from peerworth.operators.peers import (
    filter_complete_profiles,
    build_peer_set,
    score_peers,
)
from peerworth.schemas import PERCENTILE_COLUMNS
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

NUM_COMPARABLES = 5

# Up to three adjacent doubles can produce the same rounded quotient, in which case ticker breaks the tie.
_ROUNDING_TIE_MARGIN = 2


def find_nearest_by_revenue(
    companies: DataFrame, financials: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Find each company's ``k`` nearest sector peers by larger-to-smaller revenue ratio, breaking ties by ticker.

    The search runs over distinct revenues, each represented by its first ``k + 1`` tickers. Nearest
    neighbours are adjacent in sort order, so only a small window of candidates is compared.
    """
    group_cols = ["sector", "revenue"]
    statements = get_latest_year_statements(financials).filter(is_positive("revenue"))
    members = materialize(
        with_sector(statements, companies).select("ticker", *group_cols)
    )
    revenue_groups = (
        top_n_per_group(members, group_cols, ["ticker"], k + 1)
        .groupBy(*group_cols)
        .agg(collect_list(struct("revenue", "ticker")).alias("members"))
    )
    radius = k + _ROUNDING_TIE_MARGIN

    def collect_candidates(window: WindowSpec) -> dict[str, Column]:
        return {
            "candidates": flatten(
                collect_list("members").over(window.rowsBetween(-radius, radius))
            )
        }

    def score_candidate(candidate: Column) -> Column:
        ratio = greatest("revenue", candidate["revenue"]) / least(
            "revenue", candidate["revenue"]
        )
        return struct(
            ratio.alias("size_ratio"), candidate["ticker"].alias("peer_ticker")
        )

    closest = F.slice(sort_array(transform("candidates", score_candidate)), 1, k + 1)
    closest_by_group = with_bounded_window(
        revenue_groups, ["sector"], ["revenue"], radius, collect_candidates
    ).select(*group_cols, closest.alias("closest"))
    neighbours = F.slice(
        F.filter("closest", lambda peer: peer["peer_ticker"] != col("ticker")), 1, k
    )
    return (
        members.join(closest_by_group, group_cols)
        .select("ticker", "sector", posexplode(neighbours).alias("index", "peer"))
        .select(
            "ticker",
            (col("index") + 1).alias("position"),
            "sector",
            "peer.peer_ticker",
            "peer.size_ratio",
        )
    )


def find_nearest_by_percentiles(
    valuation: DataFrame, k: int = NUM_COMPARABLES
) -> DataFrame:
    """Find each company's ``k`` nearest neighbours across all sectors, by distance over the nine percentiles."""
    return find_nearest_neighbours(
        filter_complete_profiles(valuation), "ticker", PERCENTILE_COLUMNS, k
    )


def closest_peers_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five sector peers closest in revenue to each company."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return find_nearest_by_revenue(companies, financials)


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five companies most similar to each company in quality and valuation profile."""
    return find_nearest_by_percentiles(
        score_peers(build_peer_set(*read_fundamentals(spark, data_dir)))
    )
