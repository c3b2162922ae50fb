"""Sector membership history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lag, lead, max_by, when

from peerworth.operators.feeds import change_rules, filter_valid
from peerworth.operators.frames import union_all
from peerworth.operators.ordered import with_bounded_window, with_row_number
from peerworth.schemas import COMPANIES, COMPANY_FEED, INT, TEXT, UTC_TIMESTAMP, Table
from peerworth.sources.database import Database, get_output_database

SECTOR_MEMBERSHIP = Table(
    "sector_membership",
    {
        "ticker": TEXT,
        "version": INT,
        "sector": TEXT,
        "valid_from": UTC_TIMESTAMP,
        "valid_to": UTC_TIMESTAMP,
    },
    key=("ticker", "version"),
)


def build_membership_periods(
    companies: DataFrame, company_feed: DataFrame
) -> DataFrame:
    """Return each ticker's contiguous sector periods, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    ``valid_from`` is null for a stored company's first period, and ``valid_to`` is null for a current period.
    """
    new_sector = when(col("kind") == "upsert", col("sector"))
    changes = (
        filter_valid(company_feed, change_rules())
        .groupBy("ticker", col("effective_at").alias("valid_from"))
        .agg(max_by(new_sector, "change_id").alias("sector"))
    )
    states = union_all([changes, companies.select("ticker", "sector")])

    partition_by = ["ticker"]
    order_by = ["valid_from"]
    with_previous = with_bounded_window(
        states,
        partition_by,
        order_by,
        1,
        lambda window: {"before": lag("sector").over(window)},
    )
    transitions = with_previous.filter(~col("sector").eqNullSafe(col("before"))).drop(
        "before"
    )
    periods = with_bounded_window(
        transitions,
        partition_by,
        order_by,
        1,
        lambda window: {"valid_to": lead("valid_from").over(window)},
    )
    return with_row_number(
        periods.filter(isnotnull("sector")), partition_by, order_by, "version"
    )


def sector_membership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each company's sector history as SCD type 2 validity periods."""
    source = Database(spark, data_dir)
    periods = build_membership_periods(
        source.read(COMPANIES), source.read(COMPANY_FEED)
    )
    return get_output_database(spark, output_dir).replace(SECTOR_MEMBERSHIP, periods)
