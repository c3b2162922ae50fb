"""Detect duplicate listings: tickers that report the same financials and are double-counted as peers.

Two statements match if their fiscal year and ``DUPLICATE_MATCH_AMOUNTS`` are equal, and those amounts
are finite and non-zero. Two tickers are duplicates if their statements match in at least two years.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from peerworth.functions.draws import hash_bucket
from peerworth.functions.numeric import is_positive
from peerworth.operators.frames import with_group_size
from peerworth.operators.graphs import (
    connected_components,
    link_members_sharing_two_groups,
)
from peerworth.schemas import FINANCIALS
from peerworth.scratch import materialize
from peerworth.sources.database import Database

DUPLICATE_MATCH_AMOUNTS = ("revenue", "net_income", "total_assets")
_MATCH_KEY = ["fiscal_year", *DUPLICATE_MATCH_AMOUNTS]
_TICKERS_PER_BLOCK = 256


def find_duplicate_groups(financials: DataFrame) -> DataFrame:
    """Return each duplicate ticker with its group's primary (minimum) ticker and the group size."""
    shared_df = _find_shared_statements(financials).select(
        struct(*_MATCH_KEY).alias("group"), col("ticker").alias("member")
    )
    components_df = connected_components(
        link_members_sharing_two_groups(materialize(shared_df))
    )
    members_df = components_df.select(
        explode(array("node", "root")).alias("ticker"),
        col("root").alias("primary_ticker"),
    )
    return with_group_size(
        materialize(members_df.distinct()), ["primary_ticker"], "group_size"
    )


def find_duplicate_pairs(financials: DataFrame) -> DataFrame:
    """Return every pair of duplicate tickers. Prefer ``find_duplicate_groups`` when groups are large.

    Only ticker pairs that appear in the result are generated. Tickers with identical shared statements
    form one equivalence class, and classes are joined on a signature made of two statements.
    """
    profiles_df = materialize(_build_ticker_profiles(financials))
    num_blocks = ceil(count("*") / _TICKERS_PER_BLOCK).cast("int")
    classes_df = materialize(
        profiles_df.groupBy("books").agg(
            F.min("ticker").alias("class"), num_blocks.alias("blocks")
        )
    )
    members_df = materialize(
        profiles_df.join(classes_df, "books").select(
            "class",
            hash_bucket(col("blocks"), "ticker").alias("block"),
            "ticker",
            "years",
        )
    )
    return _expand_to_ticker_pairs(
        _find_matching_classes(classes_df), members_df
    ).select(
        least("ticker_a", "ticker_b").alias("ticker_a"),
        greatest("ticker_a", "ticker_b").alias("ticker_b"),
        "agreeing_years",
        size(array_intersect("years_a", "years_b")).alias("shared_years"),
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _find_shared_statements(financials: DataFrame) -> DataFrame:
    """Return the statements that match a statement from another ticker."""
    eligible_df = financials.select("ticker", *_MATCH_KEY)
    for name in DUPLICATE_MATCH_AMOUNTS:
        eligible_df = eligible_df.filter(is_positive(F.abs(name)))
    duplicate_keys_df = materialize(
        eligible_df.groupBy(*_MATCH_KEY).count().filter("count > 1")
    )
    return eligible_df.join(duplicate_keys_df, _MATCH_KEY, "left_semi")


def _build_ticker_profiles(financials: DataFrame) -> DataFrame:
    """Return tickers with at least two shared statements, listing those (``books``) and all reported ``years``."""
    candidates_df = materialize(
        _find_shared_statements(financials)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct(*_MATCH_KEY))).alias("books"))
        .filter(size("books") >= 2)
    )
    statements_by_ticker = financials.join(
        candidates_df, "ticker", "left_semi"
    ).groupBy("ticker")
    return candidates_df.join(
        statements_by_ticker.agg(collect_list("fiscal_year").alias("years")), "ticker"
    )


def _find_matching_classes(classes_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of classes with at least two statements in common, including self-pairs."""
    later_statements = F.slice("books", col("index") + 2, size("books"))
    signatures_df = (
        classes_df.hint("rebalance", "class")
        .select("*", posexplode("books").alias("index", "first"))
        .withColumn("second", explode(later_statements))
        .select(*classes_df.columns, array("first", "second").alias("signature"))
    )
    common_statements = array_intersect("books_a", "books_b")
    return (
        _suffix_columns(signatures_df, "a")
        .join(
            _suffix_columns(signatures_df, "b"),
            expr("signature_a = signature_b AND class_a <= class_b"),
        )
        .filter(F.slice(common_statements, 1, 2) == col("signature_a"))
        .select(
            "class_a",
            "blocks_a",
            "class_b",
            "blocks_b",
            size(common_statements).alias("agreeing_years"),
        )
    )


def _expand_to_ticker_pairs(
    class_pairs_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Expand class pairs into ticker pairs, salting by block to spread a large class across many tasks."""

    def explode_blocks(side: str) -> Column:
        return explode(sequence(lit(0), col(f"blocks_{side}") - 1))

    num_partitions = int(
        class_pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        class_pairs_df.withColumn("block_a", explode_blocks("a"))
        .withColumn("block_b", explode_blocks("b"))
        .repartition(num_partitions, "class_a", "block_a", "class_b", "block_b")
        .join(_suffix_columns(members_df, "a"), ["class_a", "block_a"])
        .join(_suffix_columns(members_df, "b"), ["class_b", "block_b"])
        .filter("class_a < class_b OR ticker_a < ticker_b")
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of tickers that report the same company's financials."""
    return find_duplicate_pairs(Database(spark, data_dir).read(FINANCIALS))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that report the same financials, so that each company can be counted once."""
    return find_duplicate_groups(Database(spark, data_dir).read(FINANCIALS))
