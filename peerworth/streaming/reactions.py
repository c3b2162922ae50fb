"""Price reactions around each report, computed from the filing and quote streams."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from peerworth.functions.numeric import percent_change
from peerworth.functions.times import hours_interval, utc_date
from peerworth.operators.feeds import filing_rules, drop_late_messages, filter_valid
from peerworth.operators.frames import union_all
from peerworth.operators.ordered import with_running_values
from peerworth.schemas import (
    DATE,
    DOUBLE,
    FILING_FEED,
    INT,
    LONG,
    TEXT,
    UTC_TIMESTAMP,
    Table,
)
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.partitioned import get_partition_values
from peerworth.streaming.counted_quotes import COUNTED_QUOTES, read_counted_quote_stream
from peerworth.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

REACTION_DAYS = 7

COUNTED_REPORTS = Table(
    "counted_reports",
    {
        "filing_id": LONG,
        "ticker": TEXT,
        "fiscal_year": INT,
        "filed_at": UTC_TIMESTAMP,
        "filed_date": DATE,
    },
    key=("filing_id",),
)
FILING_REACTIONS = COUNTED_REPORTS.extended(
    "filing_reactions",
    price_before=DOUBLE,
    price_after=DOUBLE,
    quotes_after=LONG,
    move_pct=DOUBLE,
)

# Tie-break order for events with the same timestamp, making both bounds of the reaction window inclusive.
_SPAN_OPENS, _QUOTE, _SPAN_CLOSES = range(3)


def compute_price_reactions(reports: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each report with the last price in the week before it and the first in the week after it.

    Avoids a range join of reports to quotes. The start and end of each reaction window are unioned with the
    ticker's quotes, and a running count gives the number of quotes in the window and identifies the first.
    """
    window_length = hours_interval(24 * REACTION_DAYS)
    event_type = col("step")

    def to_events(
        df: DataFrame,
        event_time: Column,
        type_code: int,
        id_column: str,
        *payload: Column
    ) -> DataFrame:
        return df.select(
            "ticker",
            event_time.alias("at"),
            lit(type_code).alias("step"),
            col(id_column).alias("id"),
            *payload
        )

    quote = struct("quoted_at", "price").alias("quote")
    relevant_quotes = quotes.join(
        materialize(reports.select("ticker").distinct()), "ticker", "left_semi"
    )
    events = union_all(
        [
            to_events(relevant_quotes, col("quoted_at"), _QUOTE, "quote_id", quote),
            to_events(reports, col("filed_at"), _SPAN_OPENS, "filing_id"),
            to_events(
                reports, col("filed_at") + window_length, _SPAN_CLOSES, "filing_id"
            ),
        ]
    )
    timeline = materialize(
        with_running_values(
            events,
            ["ticker"],
            ["at", "step", "id"],
            totals={"seen": (event_type == _QUOTE).cast("int")},
            latest={"last": "quote"},
        )
    )
    has_recent_quote = (event_type == _SPAN_OPENS) & (
        col("last.quoted_at") >= col("at") - window_length
    )
    window_stats = (
        timeline.filter(event_type != _QUOTE)
        .groupBy(col("id").alias("filing_id"))
        .agg(
            F.max(when(has_recent_quote, col("last.price"))).alias("price_before"),
            (F.min("seen") + 1).alias("seen"),
            (F.max("seen") - F.min("seen")).alias("quotes_after"),
        )
    )
    numbered_prices = timeline.filter(event_type == _QUOTE).select(
        "ticker", "seen", "quote.price"
    )
    return (
        reports.join(window_stats, "filing_id")
        .join(numbered_prices, ["ticker", "seen"], "left")
        .withColumn("price_after", when(col("quotes_after") > 0, col("price")))
        .withColumn("move_pct", percent_change("price_after", "price_before"))
        .select(*FILING_REACTIONS.columns)
    )


def _expand_by_reaction_window(dates: Iterable[date]) -> set[date]:
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-REACTION_DAYS, REACTION_DAYS + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if date.min.toordinal() <= ordinal <= date.max.toordinal()
    }


class ReactionUpdater:
    """Recomputes reactions for the dates that have new reports or are within a week of new quotes."""

    def __init__(self, target: Database):
        self.reactions = target.partitioned(FILING_REACTIONS, "filed_date")
        self._reports = target.partitioned(COUNTED_REPORTS, "filed_date")
        self._quotes = target.partitioned(
            COUNTED_QUOTES.extended("reaction_quotes"), "quote_date"
        )

    def apply(self, messages: DataFrame) -> None:
        """Update the reactions from a batch containing both counted reports and counted quotes."""
        new_reports = materialize(
            self._reports.unseen(messages.filter(isnotnull("filing_id")))
        )
        new_quotes = materialize(
            self._quotes.unseen(messages.filter(isnotnull("quote_id")))
        )
        affected_dates = _expand_by_reaction_window(
            get_partition_values(new_quotes, "quote_date")
        )
        affected_dates.update(get_partition_values(new_reports, "filed_date"))

        reports = self._reports.read(affected_dates).unionByName(new_reports)
        quotes = self._quotes.read(
            _expand_by_reaction_window(affected_dates)
        ).unionByName(new_quotes)
        self.reactions.replace_partitions(compute_price_reactions(reports, quotes))
        self._reports.append(new_reports)
        self._quotes.append(new_quotes)


def stream_filing_reaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Combine the filing and quote streams to compute the price move around each report."""
    source = Database(spark, data_dir)
    target = get_output_database(spark, output_dir)
    filings = drop_late_messages(
        filter_valid(source.stream(FILING_FEED, pace.files_per_batch), filing_rules()),
        "filed_at",
    )
    reports = filings.filter("kind = 'report'").withColumn(
        "filed_date", utc_date("filed_at")
    )
    messages = union_all(
        [
            reports.select(*COUNTED_REPORTS.columns),
            read_counted_quote_stream(source, pace),
        ]
    )
    updater = ReactionUpdater(target)
    run_stream(messages, updater.apply, target, "filing_reaction", pace)
    return updater.reactions.read().drop("filed_at", "filed_date")
