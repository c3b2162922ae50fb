"""Rescoring at latest and month-end prices, and backtesting of scores against subsequent returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    last_day,
    struct,
    when,
)

from peerworth.functions.metrics import valuation_multiples
from peerworth.functions.numeric import (
    percent_change,
    positive_or_null,
    round_half_even,
)
from peerworth.functions.scores import leaderboard_order, composite_score
from peerworth.operators.feeds import get_closing_quotes, usable_quotes
from peerworth.operators.frames import (
    distinct_values_subquery,
    to_long,
    nullify_non_finite,
)
from peerworth.operators.medians import summarize
from peerworth.operators.ordered import with_row_number, with_rank
from peerworth.operators.panel import (
    QUOTE_AMOUNTS,
    compute_latest_year_metrics,
    select_quote_amounts,
    with_sector,
)
from peerworth.operators.peers import build_peer_set, score_peers
from peerworth.operators.percentiles import rank_bucket, with_percentiles
from peerworth.plans.maintenance.merges import QUOTE_MERGE
from peerworth.schemas import MULTIPLES, QUOTE_FEED, RANKED_METRICS, percentile_column
from peerworth.scratch import materialize
from peerworth.sources.database import Database, Fundamentals


def compute_leaderboard_changes(
    inputs: Fundamentals, new_quotes: DataFrame
) -> DataFrame:
    """Compare each peer's score and leaderboard position under the stored and new quotes, ranked in one pass."""
    new_amounts = select_quote_amounts(new_quotes).select(
        "ticker", struct(*QUOTE_AMOUNTS).alias("fresh")
    )
    peers = build_peer_set(*inputs).join(new_amounts, "ticker", "left")
    scenarios = {
        "old": {name: name for name in QUOTE_AMOUNTS},
        "new": {name: f"fresh.{name}" for name in QUOTE_AMOUNTS},
    }
    stacked = to_long(peers, peers.drop(*QUOTE_AMOUNTS).columns, "quotes", scenarios)
    scores = score_peers(
        stacked.withColumns(valuation_multiples()), by=["quotes", "sector"]
    )
    leaderboards = with_row_number(
        scores.select("quotes", "ticker", "sector", "composite_score"),
        ["quotes"],
        leaderboard_order(),
    )

    def scenario_value(scenario: str, column: str) -> Column:
        return F.max(when(col("quotes") == scenario, col(column)))

    old_score = scenario_value("old", "composite_score")
    new_score = scenario_value("new", "composite_score")
    old_position = scenario_value("old", "position")
    new_position = scenario_value("new", "position")
    return leaderboards.groupBy("ticker", "sector").agg(
        old_score.alias("old_score"),
        new_score.alias("new_score"),
        round_half_even(new_score - old_score, 1).alias("score_change"),
        old_position.alias("old_position"),
        new_position.alias("new_position"),
        (old_position - new_position).alias("places_gained"),
    )


def compute_monthly_scores(
    companies: DataFrame, financials: DataFrame, quote_feed: DataFrame
) -> DataFrame:
    """Compute the peer valuation for every month with quotes, using each ticker's latest quote as of month end.

    Price-independent metrics are ranked once; only the four multiples are re-ranked for each month.
    """
    non_price_metrics = [name for name in RANKED_METRICS if name not in MULTIPLES]
    ranked_financials = with_percentiles(
        with_sector(compute_latest_year_metrics(financials), companies),
        ["sector"],
        non_price_metrics,
    )
    quotes = usable_quotes(quote_feed).withColumn("month_end", last_day("quote_date"))
    closes = materialize(get_closing_quotes(quotes, "month_end", *QUOTE_AMOUNTS))
    close_struct = struct("month_end", *QUOTE_AMOUNTS)
    price_histories = closes.groupBy("ticker").agg(
        collect_list(close_struct).alias("closes")
    )
    last_close = array_max(
        F.filter("closes", lambda quote: quote["month_end"] <= col("month_end"))
    )
    snapshots = (
        ranked_financials.join(price_histories, "ticker", "left")
        .withColumn("months", distinct_values_subquery(closes, "month_end"))
        .withColumn("month_end", explode("months"))
        .withColumn("close", last_close)
        .withColumns({name: col(f"close.{name}") for name in QUOTE_AMOUNTS})
    )
    peers = nullify_non_finite(snapshots, QUOTE_AMOUNTS).withColumns(
        valuation_multiples()
    )
    base_cols = ["month_end", "ticker", "sector", "price"]
    peers = peers.select(
        *base_cols, *MULTIPLES, *map(percentile_column, non_price_metrics)
    )
    ranked = with_percentiles(peers, ["month_end", "sector"], MULTIPLES)
    return ranked.select(
        *base_cols,
        "pe_ratio",
        "pe_ratio_pctile",
        composite_score().alias("composite_score"),
    )


def compute_returns_by_decile(
    valuation: DataFrame, market_data: DataFrame, quote_feed: DataFrame
) -> DataFrame:
    """Summarize forward returns by score decile, from the stored price to the latest quote after its as-of date."""
    scores = valuation.select("ticker", "composite_score").dropna()
    deciles = with_rank(scores, [], "composite_score", ["ticker"]).select(
        "ticker", rank_bucket(10).alias("decile")
    )
    latest_quotes = get_closing_quotes(
        usable_quotes(quote_feed), None, "price", "quote_date"
    )
    returns = (
        market_data.join(
            latest_quotes.withColumnRenamed("price", "last_price"), "ticker"
        )
        .filter(col("quote_date") > col("as_of_date"))
        .select(
            "ticker",
            percent_change("last_price", positive_or_null("price")).alias("return"),
        )
    )
    summary = summarize(
        materialize(deciles.join(returns, "ticker", "left").drop("ticker")),
        ["decile"],
        ["return"],
        count("*").alias("company_count"),
        avg((col("return") > 0).cast("int")).alias("gain_share"),
    )
    return summary.select(
        "decile",
        "company_count",
        "return_count",
        col("return_mean").alias("mean_return"),
        col("return_median").alias("median_return"),
        "gain_share",
    )


def score_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank all companies at the latest prices and report changes in leaderboard position."""
    db = Database(spark, data_dir)
    inputs = db.fundamentals()
    return compute_leaderboard_changes(
        inputs, QUOTE_MERGE.applied(inputs.market_data, db.read(QUOTE_FEED))
    )


def month_end_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score history for each company by rerunning the peer valuation at month-end closing prices."""
    db = Database(spark, data_dir)
    companies, financials, _ = db.fundamentals()
    return compute_monthly_scores(companies, financials, db.read(QUOTE_FEED))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether high scores were followed by high returns, by score decile."""
    db = Database(spark, data_dir)
    inputs = db.fundamentals()
    return compute_returns_by_decile(
        score_peers(build_peer_set(*inputs)), inputs.market_data, db.read(QUOTE_FEED)
    )
