"""Daily point-in-time multiples from the statement available at each close, avoiding look-ahead bias.

Quotes and filings are first deduplicated to daily granularity. This bounds a ticker's row count by the
date range regardless of feed volume, so plain windows and joins keyed on ticker are safe from skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    get,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from peerworth.functions.metrics import price_to_book, price_to_earnings
from peerworth.functions.times import utc_date
from peerworth.operators.feeds import (
    FILING_ORDER,
    get_closing_quotes,
    filing_rules,
    filter_valid,
    usable_quotes,
)
from peerworth.operators.frames import get_latest_records, union_all, nullify_non_finite
from peerworth.schemas import FILING_FEED, FINANCIALS, QUOTE_FEED, STATEMENT_KEY
from peerworth.scratch import materialize
from peerworth.sources.database import Database

_REQUIRED_AMOUNTS = ("net_income", "shares_outstanding", "total_equity")


def compute_point_in_time_multiples(
    quote_feed: DataFrame, financials: DataFrame, filing_feed: DataFrame
) -> DataFrame:
    """Compute P/E and P/B at each daily close from the latest fiscal year available as of that close."""
    closes = materialize(
        get_closing_quotes(
            usable_quotes(quote_feed), "quote_date", "price", "market_cap"
        )
    )
    stored_statements = financials.select(
        *STATEMENT_KEY, *_REQUIRED_AMOUNTS, lit("report").alias("kind")
    )
    timelines = _build_version_timelines(
        union_all(
            [_get_effective_filings_by_day(filing_feed, closes), stored_statements]
        )
    )

    def is_effective(version: Column) -> Column:
        quote_date = col("quote_date")
        return (coalesce(version["since"], quote_date) <= quote_date) & (
            coalesce(version["through"], quote_date) >= quote_date
        )

    as_of_joined = closes.join(timelines, "ticker", "left").withColumn(
        "known", get(F.filter("versions", is_effective), 0)
    )
    return nullify_non_finite(
        as_of_joined.select(*closes.columns, "known.*"),
        ["market_cap", *_REQUIRED_AMOUNTS],
    ).select(
        "ticker",
        "quote_date",
        "price",
        "fiscal_year",
        "filing_id",
        price_to_earnings().alias("pe_ratio"),
        price_to_book().alias("pb_ratio"),
    )


def _get_effective_filings_by_day(
    filing_feed: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return the latest filing per statement and effective date (``since``).

    A filing made after the day's close takes effect the next day.
    """
    filings = filter_valid(filing_feed, filing_rules()).withColumn(
        "quote_date", utc_date("filed_at")
    )
    is_after_close = coalesce(col("filed_at") > col("quoted_at"), lit(False))
    dated_filings = filings.join(closes, ["ticker", "quote_date"], "left").select(
        *STATEMENT_KEY,
        *FILING_ORDER,
        *_REQUIRED_AMOUNTS,
        "kind",
        date_add("quote_date", is_after_close.cast("int")).alias("since"),
    )
    return get_latest_records(dated_filings, [*STATEMENT_KEY, "since"], FILING_ORDER)


def _build_version_timelines(versions: DataFrame) -> DataFrame:
    """Collect each ticker's reported ``versions`` with their effective date ranges, latest fiscal year first.

    Fiscal years older than a stored statement that is never withdrawn can never be selected, so they are pruned.
    """
    statement_window = Window.partitionBy(*STATEMENT_KEY)
    is_report = col("kind") == "report"
    is_always_available = bool_or(isnull("since")).over(statement_window) & bool_and(
        is_report
    ).over(statement_window)
    cutoff_year = F.max(when(col("lasting"), col("fiscal_year"))).over(
        Window.partitionBy("ticker")
    )
    valid_through = date_sub(lead("since").over(statement_window.orderBy("since")), 1)
    version = struct("fiscal_year", "since", "through", "filing_id", *_REQUIRED_AMOUNTS)
    return (
        versions.repartition("ticker")
        .withColumns({"through": valid_through, "lasting": is_always_available})
        .withColumn("oldest_useful", coalesce(cutoff_year, "fiscal_year"))
        .filter(is_report & (col("fiscal_year") >= col("oldest_useful")))
        .groupBy("ticker")
        .agg(sort_array(collect_list(version), asc=False).alias("versions"))
    )


def point_in_time_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily P/E and P/B from the statement available as of each closing quote."""
    return compute_point_in_time_multiples(
        *map(Database(spark, data_dir).read, (QUOTE_FEED, FINANCIALS, FILING_FEED))
    )
