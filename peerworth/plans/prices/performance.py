"""Price performance of tickers and sectors, based on daily closing prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    size,
    stddev_samp,
    struct,
    when,
)

from peerworth.functions.numeric import is_positive, percent_change
from peerworth.operators.feeds import get_closing_quotes, usable_quotes
from peerworth.operators.frames import distinct_values_subquery, union_all
from peerworth.operators.panel import with_sector
from peerworth.schemas import COMPANIES, MARKET_DATA, QUOTE_FEED
from peerworth.scratch import materialize
from peerworth.sources.database import Database


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("quote_date")


def compute_risk_profiles(quote_feed: DataFrame) -> DataFrame:
    """Compute total return, volatility of log returns and maximum drawdown per ticker."""
    window = _ticker_date_window()
    price = col("price")
    drawdown = col("fall")
    return (
        get_closing_quotes(usable_quotes(quote_feed), "quote_date", "price")
        .withColumns(
            {
                "log_return": log(price / lag(price).over(window)),
                "fall": (1 - price / F.max(price).over(window)) * 100,
            }
        )
        .groupBy("ticker")
        .agg(
            count("*").cast("int").alias("day_count"),
            percent_change(
                max_by(price, "quote_date"), min_by(price, "quote_date")
            ).alias("total_return"),
            stddev_samp("log_return").alias("volatility"),
            F.max(drawdown).alias("max_drawdown"),
            min_by(
                "quote_date", when(drawdown > 0, struct(-drawdown, "quote_date"))
            ).alias("trough_date"),
        )
    )


def compute_price_indices(
    companies: DataFrame, market_data: DataFrame, quote_feed: DataFrame
) -> DataFrame:
    """Compute each sector's cap-weighted index for every quote date, with the stored prices as base 100.

    A price is valid from its quote date until the ticker's next close. Constituents are pre-aggregated
    per validity span before spans are exploded to dates, which avoids forward-filling every ticker.
    """
    valid_market_data = market_data.filter(
        is_positive("price") & is_positive("market_cap")
    )
    constituents = with_sector(
        valid_market_data.select("ticker", col("price").alias("base"), "market_cap"),
        companies,
    )
    closes = get_closing_quotes(usable_quotes(quote_feed), "quote_date", "price")
    closes = materialize(closes.select("ticker", "quote_date", "price"))
    spans = (
        union_all([closes, valid_market_data.select("ticker", "price")])
        .withColumn("until", lead("quote_date").over(_ticker_date_window()))
        .join(constituents, "ticker")
        .groupBy("sector", col("quote_date").alias("since"), "until")
        .agg(
            F.sum(col("price") / col("base") * col("market_cap")).alias("worth"),
            F.sum("market_cap").alias("weight"),
            count("*").alias("members"),
        )
    )
    quoted_members = when(col("since") == col("quote_date"), col("members")).otherwise(
        0
    )
    return (
        _sum_active_spans_per_day(
            spans,
            distinct_values_subquery(closes, "quote_date"),
            ["worth", "weight", "members"],
        )
        .groupBy("sector", "quote_date")
        .agg(
            (F.sum("worth") / F.sum("weight") * 100).alias("index_level"),
            F.sum("members").alias("member_count"),
            F.sum(quoted_members).alias("quoted_count"),
        )
    )


def _sum_active_spans_per_day(
    spans: DataFrame, dates: Column, sum_cols: list[str]
) -> DataFrame:
    """Sum ``sum_cols`` over the spans active on each ``quote_date``, per sector and span start date.

    Running sums accumulate from the longest span to the shortest. Nothing is subtracted, so an extreme
    price leaves no residual floating-point error once it has been superseded.
    """
    longest_first_window = Window.partitionBy("sector", "since").orderBy(
        desc_nulls_first("until")
    )
    start_pos = coalesce(
        array_position("dates", coalesce("shorter_until", "since")), lit(1)
    )
    end_pos = coalesce(array_position("dates", col("until")), size("dates") + 1)
    return (
        spans.withColumns(
            {name: F.sum(name).over(longest_first_window) for name in sum_cols}
        )
        .withColumn("shorter_until", lead("until").over(longest_first_window))
        .withColumn("dates", dates)
        .withColumn(
            "quote_date", explode(F.slice("dates", start_pos, end_pos - start_pos))
        )
    )


def price_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return, volatility and maximum drawdown from its daily closes."""
    return compute_risk_profiles(Database(spark, data_dir).read(QUOTE_FEED))


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily cap-weighted price index for each sector, starting from the stored snapshot."""
    return compute_price_indices(
        *map(Database(spark, data_dir).read, (COMPANIES, MARKET_DATA, QUOTE_FEED))
    )
