"""Validation rules and ordering for the quote, filing and company change feeds.

Messages are ordered by event time and then by id, never by arrival. Replayed messages are exact
duplicates, so anything built on ``get_latest_records`` needs no separate deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from peerworth.functions.numeric import is_positive
from peerworth.functions.times import hours_interval, utc_date
from peerworth.operators.frames import get_latest_records

QUOTE_ORDER = ("quoted_at", "quote_id")
FILING_ORDER = ("filed_at", "filing_id")
CHANGE_ORDER = ("effective_at", "change_id")

MAX_DELAY_HOURS = 24

# Maps each rejection reason to the condition that a valid message must satisfy.
Rules = dict[str, Column]


def quote_rules() -> Rules:
    """Return the rules for a valid quote: it has a ticker, a timestamp and a finite, positive price."""
    return {
        "no_ticker": isnotnull("ticker"),
        "no_time": isnotnull("quoted_at"),
        "bad_price": is_positive("price"),
    }


def filing_rules() -> Rules:
    """Return the rules for a valid filing: a report or withdrawal with a ticker, fiscal year and timestamp."""
    return {
        "no_ticker": isnotnull("ticker"),
        "no_year": isnotnull("fiscal_year"),
        "no_time": isnotnull("filed_at"),
        "unknown_kind": col("kind").isin("report", "withdraw"),
    }


def change_rules() -> Rules:
    """Return the rules for a valid company change: a timestamped delisting, or upsert of name and sector, by ticker."""
    is_delisting = col("kind") == "delist"
    return {
        "no_ticker": isnotnull("ticker"),
        "no_time": isnotnull("effective_at"),
        "unknown_kind": col("kind").isin("upsert", "delist"),
        "no_name": is_delisting | isnotnull("name"),
        "no_sector": is_delisting | isnotnull("sector"),
    }


def filter_valid(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return the messages that satisfy every rule."""
    for condition in rules.values():
        messages = messages.filter(condition)
    return messages


def filter_invalid(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return the messages that fail validation, with the first failed rule as ``reason``."""
    reason = coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in rules.items())
    )
    return messages.withColumn("reason", reason).filter(col("reason").isNotNull())


def drop_late_messages(messages: DataFrame, event_time_col: str) -> DataFrame:
    """Keep only the messages received within ``MAX_DELAY_HOURS`` of their event time."""
    return messages.filter(
        col("received_at") <= col(event_time_col) + hours_interval(MAX_DELAY_HOURS)
    )


def usable_quotes(quote_feed: DataFrame) -> DataFrame:
    """Return the valid quotes with ``quote_date`` added. Replayed quotes are not deduplicated."""
    return filter_valid(quote_feed, quote_rules()).withColumn(
        "quote_date", utc_date("quoted_at")
    )


def get_closing_quotes(
    quotes: DataFrame, period_col: str | None, *value_cols: str
) -> DataFrame:
    """Return the given columns of each ticker's latest valid quote per period, or overall if ``period_col`` is None."""
    key_cols = ["ticker"] if period_col is None else ["ticker", period_col]
    return get_latest_records(
        quotes.select(*key_cols, *QUOTE_ORDER, *value_cols), key_cols, QUOTE_ORDER
    )
