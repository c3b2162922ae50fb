"""Alerts for quotes that move a company's P/E into or out of its sector's usual band."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, when

from peerworth.functions.metrics import price_to_earnings
from peerworth.functions.numeric import is_positive
from peerworth.operators.feeds import QUOTE_ORDER
from peerworth.operators.frames import broadcast_if_small
from peerworth.operators.ordered import with_bounded_window
from peerworth.operators.panel import get_latest_year_statements, with_sector
from peerworth.schemas import (
    COMPANIES,
    DATE,
    DOUBLE,
    FINANCIALS,
    LONG,
    SECTOR_ASSUMPTIONS,
    TEXT,
    UTC_TIMESTAMP,
    Table,
)
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.streaming.counted_quotes import COUNTED_QUOTES, read_counted_quote_stream
from peerworth.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from peerworth.streaming.timelines import TickerEventLog

ZONED_QUOTES = COUNTED_QUOTES.extended(
    "zoned_quotes", received_at=UTC_TIMESTAMP, pe_ratio=DOUBLE, zone=TEXT
)
VALUATION_ALERTS = Table(
    "valuation_alerts",
    {
        "quote_id": LONG,
        "ticker": TEXT,
        "quoted_at": UTC_TIMESTAMP,
        "pe_ratio": DOUBLE,
        "from_zone": TEXT,
        "to_zone": TEXT,
        "quote_date": DATE,
    },
    key=("quote_id",),
)


def build_watch_list(
    companies: DataFrame, financials: DataFrame, assumptions: DataFrame
) -> DataFrame:
    """Return the currently profitable companies whose sector has a P/E band."""
    is_profitable = is_positive("net_income") & is_positive("shares_outstanding")
    profitable = with_sector(
        get_latest_year_statements(financials).filter(is_profitable), companies
    )
    watch_list = profitable.join(broadcast_if_small(assumptions), "sector")
    return watch_list.select(
        "ticker", "net_income", "shares_outstanding", "pe_low", "pe_high"
    )


def with_valuation_zones(quotes: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the quotes of watch list companies, each with its P/E and ``zone``: cheap, fair or rich."""
    pe_ratio = col("pe_ratio")
    zone = when(pe_ratio < col("pe_low"), "cheap").when(
        pe_ratio > col("pe_high"), "rich"
    )
    with_pe = quotes.join(watch_list, "ticker").withColumn(
        "pe_ratio", price_to_earnings()
    )
    return with_pe.withColumn("zone", zone.otherwise("fair")).select(
        *ZONED_QUOTES.columns
    )


def detect_zone_changes(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose zone differs from that of the ticker's previous quote."""
    lagged = with_bounded_window(
        quotes, ["ticker"], QUOTE_ORDER, 1, lambda w: {"from_zone": lag("zone").over(w)}
    )
    return lagged.filter("zone <> from_zone").withColumnRenamed("zone", "to_zone")


def stream_valuation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert whenever a quote moves a company's P/E into or out of its sector's usual band.

    Each ticker's zone is persisted in its event log, so it survives a restart. A late quote can add or
    retract an alert, so the partitions of unsettled dates are overwritten rather than appended to.
    """
    source = Database(spark, data_dir)
    target = get_output_database(spark, output_dir)
    watch_list = materialize(
        build_watch_list(*map(source.read, (COMPANIES, FINANCIALS, SECTOR_ASSUMPTIONS)))
    )
    event_log = TickerEventLog(target, ZONED_QUOTES, QUOTE_ORDER)
    alerts = target.partitioned(VALUATION_ALERTS, "quote_date")

    def write_alerts(recent_quotes: DataFrame, reprocessed_dates: list[date]) -> None:
        alerts.replace_partitions(
            materialize(detect_zone_changes(recent_quotes)), covered=reprocessed_dates
        )

    def process_batch(quotes: DataFrame) -> None:
        event_log.extend(
            with_valuation_zones(event_log.log.unseen(quotes), watch_list), write_alerts
        )

    run_stream(
        read_counted_quote_stream(source, pace, "received_at"),
        process_batch,
        target,
        "valuation_alerts",
        pace,
    )
    return alerts.read().drop("quote_date")
