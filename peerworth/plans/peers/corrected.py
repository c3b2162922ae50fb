"""Peer scores after deduplicating listings or normalizing sector labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lower,
    regexp_replace,
    struct,
    trim,
)

from peerworth.operators.frames import (
    broadcast_if_small,
    with_group_aggregates,
    with_group_size,
)
from peerworth.operators.peers import (
    materialize_peer_metrics,
    build_peer_set,
    score_peers,
)
from peerworth.plans.audits.duplicates import find_duplicate_groups
from peerworth.schemas import COMPANIES, PERCENTILE_COLUMNS, RANKED_METRICS
from peerworth.scratch import materialize
from peerworth.sources.database import get_output_database, read_fundamentals


def score_deduplicated_peers(
    valuation: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Deduplicate listings with identical financials within each sector, preferring scored ones, and re-rank."""
    listing = struct(
        isnull("composite_score").alias("is_unscored"),
        "ticker",
        col("composite_score").alias("original_score"),
        *RANKED_METRICS,
    )
    deduplicated = materialize(
        valuation.join(duplicate_groups, "ticker", "left")
        .groupBy("sector", coalesce("primary_ticker", "ticker").alias("company"))
        .agg(F.min(listing).alias("kept"), count("*").alias("listing_count"))
        .select("sector", "listing_count", "kept.*")
    )
    count_cols = ["listing_count", "peer_count"]
    ranked = score_peers(
        with_group_size(deduplicated, ["sector"], "peer_count"),
        keep=[*count_cols, "original_score"],
    )
    return ranked.select(
        "ticker",
        "sector",
        *count_cols,
        *PERCENTILE_COLUMNS,
        "composite_score",
        "original_score",
    )


def normalize_sector_spellings(companies: DataFrame) -> DataFrame:
    """Map each ``sector`` to ``clean_sector``, its most frequent case or spacing variant.

    ``spellings`` is the number of variants.
    """
    normalized_sector = regexp_replace(trim(lower("sector")), " +", " ")
    spelling_counts = materialize(
        companies.groupBy("sector").count().withColumn("plain", normalized_sector)
    )
    most_frequent = F.min(struct(-col("count"), "sector"))["sector"]
    canonical = spelling_counts.groupBy("plain").agg(
        most_frequent.alias("clean_sector"), count("*").alias("spellings")
    )
    return spelling_counts.join(canonical, "plain").select(
        "sector", "clean_sector", "spellings"
    )


def compare_relabelled_scores(
    relabelled: DataFrame, peers: DataFrame, sector_mapping: DataFrame
) -> DataFrame:
    """Compare each company's peer count and score before and after sector normalization.

    Only sectors with multiple spellings are re-ranked.
    """
    affected_peers = peers.join(broadcast_if_small(sector_mapping), "sector").filter(
        "spellings > 1"
    )
    report = relabelled.select("ticker", "sector", "clean_sector", "spellings")
    sector_sizes = materialize(
        peers.groupBy("sector").count().join(sector_mapping, "sector")
    )
    for prefix, group_col, members in (
        ("old", "sector", peers),
        ("new", "clean_sector", affected_peers),
    ):
        scores = score_peers(members, by=[group_col]).select(
            "ticker", col("composite_score").alias(f"{prefix}_score")
        )
        report = with_group_aggregates(
            report,
            sector_sizes.groupBy(group_col).agg(
                F.sum("count").alias(f"{prefix}_peers")
            ),
            [group_col],
        )
        report = report.join(scores, "ticker", "left").fillna({f"{prefix}_peers": 0})
    new_score = expr("if(spellings > 1, new_score, old_score) AS new_score")
    return report.select(
        "ticker",
        "sector",
        "clean_sector",
        "old_peers",
        "new_peers",
        "old_score",
        new_score,
    )


def deduplicated_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score companies, counting each group of duplicate listings as a single peer."""
    inputs = read_fundamentals(spark, data_dir)
    return score_deduplicated_peers(
        score_peers(build_peer_set(*inputs)), find_duplicate_groups(inputs.financials)
    )


def repair_sector_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the companies table with normalized sector labels and report the impact on peer counts and scores."""
    inputs = read_fundamentals(spark, data_dir)
    sector_mapping = materialize(normalize_sector_spellings(inputs.companies))
    relabelled = materialize(
        inputs.companies.join(broadcast_if_small(sector_mapping), "sector")
    )
    report = compare_relabelled_scores(
        relabelled, materialize_peer_metrics(*inputs), sector_mapping
    )
    repaired = relabelled.withColumn("sector", col("clean_sector"))
    get_output_database(spark, output_dir).snapshots(COMPANIES).replace(repaired)
    return report
