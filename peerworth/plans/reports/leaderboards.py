"""Cross-company reports: the leaderboard, sector shortlists, the valuation map and peer list lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from peerworth.functions.scores import (
    bar_width,
    leaderboard_order,
    bubble_size,
    direction,
    component_score,
)
from peerworth.operators.frames import top_n_per_group, with_group_aggregates
from peerworth.operators.ordered import with_row_number
from peerworth.operators.peers import (
    benchmarks,
    deduplicate_peer_lists,
    build_peer_set,
    score_peers,
)
from peerworth.schemas import PEER_LISTS, PRICE_METRICS, QUALITY_METRICS
from peerworth.scratch import materialize
from peerworth.sources.database import Database, read_fundamentals

HEADLINE_COLUMNS = (
    "ticker",
    "name",
    "sector",
    "pe_ratio",
    "ev_ebitda",
    "roe",
    "composite_score",
)
SHORTLIST_LENGTH = 10


def with_company_names(valuation: DataFrame, companies: DataFrame) -> DataFrame:
    """Join company names onto a stored valuation table, which has no name column."""
    return valuation.join(companies.select("ticker", "name"), "ticker")


def build_leaderboard(valuation: DataFrame) -> DataFrame:
    """Rank all companies by composite score and add their quality and value scores. Requires a ``name`` column."""
    return _with_bar_widths(
        with_row_number(_select_entry_columns(valuation), [], leaderboard_order())
    )


def get_leaderboard_entry(company: DataFrame, valuation: DataFrame) -> DataFrame:
    """Return one company's leaderboard row, counting higher-ranked companies to avoid a global sort."""
    sort_key = struct(isnull("composite_score"), 0.0 - col("composite_score"), "ticker")
    higher_ranked_count = valuation.filter(
        sort_key < company.agg(F.min(sort_key)).scalar()
    ).agg(count("*"))
    return _with_bar_widths(
        _select_entry_columns(company).withColumn(
            "position", higher_ranked_count.scalar() + 1
        )
    )


def _select_entry_columns(valuation: DataFrame) -> DataFrame:
    return valuation.select(
        *HEADLINE_COLUMNS,
        component_score(QUALITY_METRICS).alias("quality_score"),
        component_score(PRICE_METRICS).alias("value_score"),
    )


def _with_bar_widths(entries: DataFrame) -> DataFrame:
    return entries.select(
        "position",
        *HEADLINE_COLUMNS,
        direction("composite_score").alias("direction"),
        "quality_score",
        "value_score",
        bar_width("quality_score").alias("quality_width"),
        bar_width("value_score").alias("value_width"),
    )


def build_shortlists(valuation: DataFrame, top_n: int = SHORTLIST_LENGTH) -> DataFrame:
    """Return the top N companies per sector by score, among those with positive net income and equity."""
    is_eligible = (col("net_income") > 0) & (col("total_equity") > 0)
    candidates = valuation.filter(is_eligible & isnotnull("composite_score"))
    top_ranked = top_n_per_group(candidates, ["sector"], leaderboard_order(), top_n)
    return top_ranked.select(
        "sector", "position", "ticker", "name", "composite_score", "pe_ratio", "roe"
    )


def build_bubble_chart_points(peers: DataFrame) -> DataFrame:
    """Return one point per peer for the bubble chart of P/E against return on equity."""
    return peers.select(
        "sector", "ticker", "pe_ratio", "roe", bubble_size().alias("bubble_size")
    )


def enrich_peer_lists(
    peer_lists: DataFrame,
    companies: DataFrame,
    valuation: DataFrame,
    sector_benchmarks: DataFrame,
) -> DataFrame:
    """Add company details, valuation and sector medians to each list entry; ``found`` is false for unknown tickers.

    The details are joined per company first, so the list entries, which may be skewed on ticker,
    go through a single join that Spark's skew handling can split.
    """
    details = (
        with_group_aggregates(companies, sector_benchmarks, ["sector"])
        .join(valuation.drop("sector", "name"), "ticker", "left")
        .select(
            "ticker",
            "name",
            "sector",
            "pe_ratio",
            "roe",
            "composite_score",
            "pe_ratio_median",
            "roe_median",
        )
    )
    enriched = materialize(deduplicate_peer_lists(peer_lists)).join(
        materialize(details), "ticker", "left"
    )
    return enriched.select(
        "list_id", "ticker", isnotnull("sector").alias("found"), *details.columns[1:]
    )


def valuation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies in one leaderboard by their sector-relative composite score."""
    return build_leaderboard(
        score_peers(build_peer_set(*read_fundamentals(spark, data_dir)), keep=["name"])
    )


def top_picks_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist the ten highest-scoring profitable companies in each sector."""
    peers = build_peer_set(*read_fundamentals(spark, data_dir))
    return build_shortlists(
        score_peers(peers, keep=["name", "net_income", "total_equity"])
    )


def valuation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bubble chart points for P/E against return on equity, by sector."""
    return build_bubble_chart_points(
        build_peer_set(*read_fundamentals(spark, data_dir))
    )


def peer_list_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up company, valuation and sector medians for every ticker on analysts' peer lists."""
    database = Database(spark, data_dir)
    inputs = database.fundamentals()
    valuation = materialize(score_peers(build_peer_set(*inputs)))
    medians = benchmarks(valuation, metrics=["pe_ratio", "roe"])
    return enrich_peer_lists(
        database.read(PEER_LISTS), inputs.companies, valuation, medians
    )
