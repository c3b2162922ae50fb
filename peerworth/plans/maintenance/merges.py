"""Merge the three change feeds into the three input tables.

Each row records the last message applied to it, and deleted rows are retained as tombstones. A
late-arriving older message therefore never overwrites newer data, so the merge is idempotent and
independent of message order and batching.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from peerworth.functions.numeric import finite_or_null
from peerworth.functions.times import utc_date
from peerworth.operators import feeds
from peerworth.operators.constraints import conform_to_schema
from peerworth.operators.frames import upsert, nullify_non_finite
from peerworth.schemas import (
    AMOUNT_COLUMNS,
    COMPANIES,
    COMPANY_FEED,
    FILING_FEED,
    FINANCIALS,
    BOOLEAN,
    LONG,
    MARKET_DATA,
    QUOTE_FEED,
    UTC_TIMESTAMP,
    Table,
)
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.rejects import RejectsTable
from peerworth.sources.snapshots import drop_tombstones


@dataclass(frozen=True)
class MergeSpec:
    """Defines how valid feed messages map to table rows, and the ordering that resolves key conflicts."""

    base: Table
    merged: Table
    feed: Table
    rules: Callable[[], feeds.Rules]
    as_rows: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    finite_columns: tuple[str, ...] = ()

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform rows to the merged table's schema. Base table rows get null message metadata."""
        return conform_to_schema(
            nullify_non_finite(df, self.finite_columns), self.merged
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        """Return one upsert candidate per valid message."""
        return self.conformed(self.as_rows(feeds.filter_valid(messages, self.rules())))

    def applied(self, base_df: DataFrame, messages: DataFrame) -> DataFrame:
        """Return the table with the messages applied, without writing it."""
        return drop_tombstones(
            upsert(
                self.conformed(base_df),
                self.changes(messages),
                self.base.key,
                self.order,
            )
        )


COMPANY_MERGE = MergeSpec(
    base=COMPANIES,
    merged=COMPANIES.extended(
        effective_at=UTC_TIMESTAMP, change_id=LONG, removed=BOOLEAN
    ),
    feed=COMPANY_FEED,
    rules=feeds.change_rules,
    as_rows=lambda changes: changes.withColumn("removed", col("kind") == "delist"),
    order=feeds.CHANGE_ORDER,
)
FILING_MERGE = MergeSpec(
    base=FINANCIALS,
    merged=FINANCIALS.extended(filed_at=UTC_TIMESTAMP, filing_id=LONG, removed=BOOLEAN),
    feed=FILING_FEED,
    rules=feeds.filing_rules,
    as_rows=lambda filings: filings.withColumn("removed", col("kind") == "withdraw"),
    order=feeds.FILING_ORDER,
    finite_columns=AMOUNT_COLUMNS,
)
QUOTE_MERGE = MergeSpec(
    base=MARKET_DATA,
    merged=MARKET_DATA.extended(quoted_at=UTC_TIMESTAMP, quote_id=LONG),
    feed=QUOTE_FEED,
    rules=feeds.quote_rules,
    as_rows=lambda quotes: quotes.withColumns(
        {
            "as_of_date": utc_date("quoted_at"),
            "market_cap": finite_or_null("market_cap"),
        }
    ),
    # A base table quote has a date but no timestamp, so it takes precedence only if its date is later.
    order=("as_of_date", *feeds.QUOTE_ORDER),
)


class MergedTable:
    """A persisted copy of an input table, updated from its feed. Invalid messages go to a rejects table."""

    def __init__(self, spec: MergeSpec, source: Database, target: Database):
        self._merge = spec
        self._stored = target.snapshots(
            spec.merged, spec.conformed(source.read(spec.base))
        )
        self.rejects = RejectsTable(target, spec.feed, spec.rules())

    def apply(self, messages: DataFrame) -> None:
        """Upsert a batch of feed messages and quarantine the invalid ones."""
        self.rejects.set_aside(messages)
        self._stored.upsert(self._merge.changes(messages), self._merge.order)

    def read(self) -> DataFrame:
        """Return the current rows, each with the metadata of the last message applied to it."""
        return drop_tombstones(self._stored.read())


def _merge_full_feed(
    spec: MergeSpec, source: Database, output_dir: str | None
) -> DataFrame:
    table = MergedTable(spec, source, get_output_database(source.spark, output_dir))
    table.apply(source.read(spec.feed))
    return table.read()


def merge_company_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply listings, reclassifications and delistings to a stored copy of the company list."""
    companies = _merge_full_feed(COMPANY_MERGE, Database(spark, data_dir), output_dir)
    return companies.select(*COMPANIES.columns, "change_id")


def merge_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, restated and withdrawn statements into a stored copy of the statement table."""
    statements = _merge_full_feed(FILING_MERGE, Database(spark, data_dir), output_dir)
    return statements.select(*FINANCIALS.columns, "filing_id")


def merge_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert quotes into a stored copy of the quote snapshot and report each row's merge outcome."""
    source = Database(spark, data_dir)
    existing_tickers = source.read(MARKET_DATA).select(
        "ticker", lit("updated").alias("outcome")
    )
    quotes = _merge_full_feed(QUOTE_MERGE, source, output_dir)
    outcome = coalesce(when(isnull("quote_id"), "kept"), "outcome", lit("inserted"))
    return quotes.join(existing_tickers, "ticker", "left").select(
        *MARKET_DATA.columns, outcome.alias("outcome")
    )
