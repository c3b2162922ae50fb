"""Successor chains from renames and takeovers, and peer communities derived from analysts' peer lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from peerworth.operators.feeds import CHANGE_ORDER, change_rules, filter_valid
from peerworth.operators.frames import get_latest_records, with_group_aggregates
from peerworth.operators.graphs import (
    connected_components,
    resolve_link_chains,
    link_members_sharing_two_groups,
)
from peerworth.operators.peers import deduplicate_peer_lists
from peerworth.schemas import COMPANIES, COMPANY_FEED, PEER_LISTS
from peerworth.scratch import materialize
from peerworth.sources.database import Database


def resolve_successor_chains(
    companies: DataFrame, company_feed: DataFrame
) -> DataFrame:
    """Resolve each delisted ticker to its final successor and report whether that successor is listed."""
    changes = filter_valid(company_feed, change_rules()).select(
        "ticker", "kind", "successor", *CHANGE_ORDER
    )
    latest_changes = materialize(get_latest_records(changes, ["ticker"], CHANGE_ORDER))
    paths = resolve_link_chains(
        latest_changes.filter("kind = 'delist'").selectExpr(
            "ticker AS node", "successor AS target"
        )
    )
    unchanged_tickers = companies.join(latest_changes, "ticker", "left_anti").select(
        "ticker"
    )
    listed_tickers = unchanged_tickers.unionByName(
        latest_changes.filter("kind = 'upsert'").select("ticker")
    )
    status = (
        when(isnull("hops"), "loop").when(col("listed"), "listed").otherwise("ended")
    )
    return (
        # Cyclic chains use their own ticker as the join key to avoid skew on the null key.
        paths.withColumn("ticker", coalesce("end", "node"))
        .join(listed_tickers.withColumn("listed", lit(True)), "ticker", "left")
        .select(
            col("node").alias("ticker"),
            col("end").alias("final_ticker"),
            col("hops").cast("int"),
            status.alias("status"),
        )
    )


def find_communities(companies: DataFrame, peer_lists: DataFrame) -> DataFrame:
    """Assign each company to a connected component, linking companies that share at least two peer lists."""
    memberships = deduplicate_peer_lists(peer_lists).join(
        companies.select("ticker"), "ticker"
    )
    edges = link_members_sharing_two_groups(
        materialize(memberships.selectExpr("list_id AS group", "ticker AS member"))
    )
    components = connected_components(edges).withColumnRenamed("node", "ticker")
    assignments = materialize(
        companies.join(components, "ticker", "left").select(
            "ticker", "sector", coalesce("root", "ticker").alias("community")
        )
    )
    community_stats = assignments.groupBy("community").agg(
        count("*").alias("community_size"),
        count_distinct("sector").alias("sector_count"),
    )
    return with_group_aggregates(assignments, community_stats, ["community"]).select(
        "ticker", *community_stats.columns
    )


def ticker_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each delisted company to its current ticker by following renames and takeovers."""
    db = Database(spark, data_dir)
    return resolve_successor_chains(db.read(COMPANIES), db.read(COMPANY_FEED))


def peer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive peer groups from companies that repeatedly co-occur in analysts' peer lists."""
    db = Database(spark, data_dir)
    return find_communities(db.read(COMPANIES), db.read(PEER_LISTS))
