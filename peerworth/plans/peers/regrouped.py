"""Composite scores within alternative peer groups: industries and analysts' peer lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from peerworth.operators.frames import with_group_size
from peerworth.operators.peers import (
    deduplicate_peer_lists,
    materialize_peer_metrics,
    score_peers,
)
from peerworth.schemas import PEER_LISTS, PERCENTILE_COLUMNS
from peerworth.scratch import materialize
from peerworth.sources.database import Database, read_fundamentals

MIN_INDUSTRY_SIZE = 5


def score_by_industry(peers: DataFrame, min_size: int = MIN_INDUSTRY_SIZE) -> DataFrame:
    """Score each peer within its industry, falling back to its sector if the industry is null or too small."""
    industry_key = ["sector", "industry"]
    peers_with_sizes = with_group_size(
        with_group_size(peers, ["sector"], "sector_size"), industry_key, "industry_size"
    )
    passthrough_cols = ["industry", "sector_size", "industry_size"]
    sector_scores = score_peers(
        peers_with_sizes, keep=passthrough_cols
    ).withColumnRenamed("composite_score", "sector_score")
    use_industry = isnotnull("industry") & (col("industry_size") >= min_size)
    return score_peers(
        sector_scores, by=industry_key, keep=[*passthrough_cols, "sector_score"]
    ).select(
        "ticker",
        *industry_key,
        when(use_industry, "industry").otherwise("sector").alias("peer_level"),
        when(use_industry, col("industry_size"))
        .otherwise(col("sector_size"))
        .alias("peer_count"),
        when(use_industry, col("composite_score"))
        .otherwise(col("sector_score"))
        .alias("composite_score"),
        "sector_score",
    )


def score_by_peer_list(peers: DataFrame, peer_lists: DataFrame) -> DataFrame:
    """Compute percentiles and composite scores for the current peers within each peer list."""
    members = materialize(deduplicate_peer_lists(peer_lists).join(peers, "ticker"))
    valuation = score_peers(
        with_group_size(members, ["list_id"], "peer_count"),
        by=["list_id"],
        keep=["peer_count"],
    )
    return valuation.select(
        "list_id", "ticker", "peer_count", *PERCENTILE_COLUMNS, "composite_score"
    )


def industry_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score companies against their own industry, or their sector where the industry is too small."""
    return score_by_industry(
        materialize_peer_metrics(*read_fundamentals(spark, data_dir), keep=["industry"])
    )


def peer_list_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and score companies within each analyst-defined peer group."""
    db = Database(spark, data_dir)
    return score_by_peer_list(
        materialize_peer_metrics(*db.fundamentals()), db.read(PEER_LISTS)
    )
