"""Stock screens: filter companies by sector, search text and metric bounds.

Filters are always applied last, because filtering before ranking would change the peer groups.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from peerworth.functions.scores import leaderboard_order, direction
from peerworth.functions.search import (
    matches_sector,
    matches_text,
    normalize_sector_filter,
    within_bounds,
)
from peerworth.operators.frames import (
    join_null_safe,
    broadcast_if_small,
    with_group_size,
)
from peerworth.operators.ordered import with_row_number
from peerworth.operators.panel import get_latest_row_per_ticker, compute_yearly_metrics
from peerworth.operators.peers import build_peer_set, score_peers
from peerworth.schemas import ALL_METRICS, SAVED_SCREENS
from peerworth.scratch import materialize
from peerworth.sources.database import Database


def build_company_list(companies: DataFrame, metrics: DataFrame) -> DataFrame:
    """List every company with the direction and magnitude of revenue growth in its own latest fiscal year."""
    latest_growth = get_latest_row_per_ticker(metrics).select(
        "ticker", "fiscal_year", "revenue_growth"
    )
    return (
        companies.select("ticker", "name", "sector")
        .join(latest_growth, "ticker", "left")
        .withColumns(
            {
                "direction": direction("revenue_growth"),
                "magnitude": F.abs("revenue_growth"),
            }
        )
    )


def search(df: DataFrame, sector: str | None = None, text: str = "") -> DataFrame:
    """Apply an ad-hoc sector and text filter to any DataFrame with ticker, name and sector columns."""
    return df.filter(matches_sector(lit(sector)) & matches_text(lit(text)))


def join_saved_screens(df: DataFrame, screens: DataFrame) -> DataFrame:
    """Join each row to every saved screen whose sector and search text it matches.

    Each row is exploded to two join keys, its sector and null (any sector), so it is never compared
    with other sectors' screens.
    """
    keyed_screens = screens.withColumn(
        "_wanted", normalize_sector_filter(col("sector"))
    ).drop("sector")
    keyed_df = df.withColumn("_wanted", explode(array("sector", lit(None))))
    matches = join_null_safe(
        keyed_df, broadcast_if_small(keyed_screens), ["_wanted"], "inner"
    )
    return matches.filter(matches_text(col("search_text"))).drop("_wanted")


def find_screen_matches(company_list: DataFrame, screens: DataFrame) -> DataFrame:
    """Return the companies that match each screen, with the screen's match count."""
    matches = materialize(
        join_saved_screens(company_list, screens).select(
            "screen_id", *company_list.columns
        )
    )
    return with_group_size(matches, ["screen_id"], "match_count")


def find_matches_within_bounds(valuation: DataFrame, screens: DataFrame) -> DataFrame:
    """Return the companies that match each screen and fall within its metric bounds, ranked by score."""
    matches = join_saved_screens(valuation, screens).filter(
        within_bounds(col("bounds"))
    )
    scores = matches.select("screen_id", "ticker", "composite_score")
    return with_row_number(materialize(scores), ["screen_id"], leaderboard_order())


def company_search(
    spark: SparkSession, data_dir: str, sector: str | None = None, text: str = ""
) -> DataFrame:
    """List companies with their latest revenue growth, optionally filtered by sector and search text."""
    companies, financials, _ = Database(spark, data_dir).fundamentals()
    return search(
        build_company_list(companies, compute_yearly_metrics(financials)), sector, text
    )


def company_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved sector and text search, showing each match's latest revenue growth."""
    database = Database(spark, data_dir)
    companies, financials, _ = database.fundamentals()
    company_list = build_company_list(companies, compute_yearly_metrics(financials))
    return find_screen_matches(company_list, database.read(SAVED_SCREENS))


def threshold_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved screen with its metric bounds, and rank its matches by score."""
    database = Database(spark, data_dir)
    valuation = score_peers(
        build_peer_set(*database.fundamentals()), keep=["name", *ALL_METRICS]
    )
    return find_matches_within_bounds(valuation, database.read(SAVED_SCREENS))
