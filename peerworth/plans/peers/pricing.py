"""Peer-implied prices, Pareto frontier layers and capped portfolio weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, least, lit

from peerworth.functions.numeric import (
    is_positive,
    percent_change,
    positive_or_null,
    row_mean,
)
from peerworth.operators.frames import with_group_aggregates
from peerworth.operators.frontier import assign_pareto_layers
from peerworth.operators.medians import summarize
from peerworth.operators.ordered import with_running_values
from peerworth.operators.peers import (
    materialize_peer_metrics,
    build_peer_set,
    score_peers,
)
from peerworth.schemas import PRICE_METRICS
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

PRICING_AMOUNTS = (
    "net_income",
    "ebitda",
    "total_equity",
    "total_debt",
    "cash_and_equiv",
    "shares_outstanding",
)

# Maximum weight of a holding, as a multiple of the portfolio's equal weight (1 / number of holdings).
WEIGHT_LIMIT_MULTIPLE = 3


def compute_implied_prices(peers: DataFrame, market_data: DataFrame) -> DataFrame:
    """Compute each company's implied share price and upside from its sector's median positive multiples."""
    positive_multiples = peers.withColumns(
        {name: positive_or_null(name) for name in PRICE_METRICS}
    )
    medians = summarize(positive_multiples, ["sector"], PRICE_METRICS)

    def implied_value(multiple_col: str, amount_col: str) -> Column:
        return col(f"{multiple_col}_median") * positive_or_null(amount_col)

    equity_values = {
        "price_by_pe": implied_value("pe_ratio", "net_income"),
        "price_by_ev": implied_value("ev_ebitda", "ebitda")
        - col("total_debt")
        + col("cash_and_equiv"),
        "price_by_pb": implied_value("pb_ratio", "total_equity"),
    }
    prices = [
        positive_or_null(value / positive_or_null("shares_outstanding")).alias(name)
        for name, value in equity_values.items()
    ]
    return (
        with_group_aggregates(peers, medians, ["sector"])
        .join(market_data.select("ticker", "price"), "ticker", "left")
        .select("ticker", "sector", "price", *prices)
        .withColumn("implied_price", row_mean(list(equity_values)))
        .withColumn(
            "upside_pct", percent_change("implied_price", positive_or_null("price"))
        )
    )


def compute_pareto_layers(peers: DataFrame) -> DataFrame:
    """Assign profitable peers to Pareto layers by P/E and ROE, starting with each sector's non-dominated set."""
    points = peers.filter((col("pe_ratio") > 0) & isnotnull("roe"))
    return assign_pareto_layers(
        points.select("ticker", "sector", "pe_ratio", "roe"),
        ["sector"],
        "pe_ratio",
        "roe",
    )


def compute_capped_weights(
    valuation: DataFrame, limit_multiple: float = WEIGHT_LIMIT_MULTIPLE
) -> DataFrame:
    """Compute market cap weights for each sector's positively scored companies, capped at the weight limit.

    If exactly the j largest holdings are capped, the remaining weight is distributed pro rata among
    the rest. Each j yields a candidate scaling factor and the correct factor is their maximum, so a
    single running sum replaces iterative redistribution of the excess weight.
    """
    is_eligible = (col("composite_score") > 0) & is_positive("market_cap")
    holdings = materialize(
        valuation.filter(is_eligible).select("ticker", "sector", "market_cap")
    )
    portfolios = holdings.groupBy("sector").agg(
        count("*").alias("size"),
        F.sum("market_cap").alias("total_cap"),
        (limit_multiple / count("*")).alias("weight_limit"),
    )
    running_totals = with_running_values(
        holdings,
        ["sector"],
        ["market_cap", "ticker"],
        totals={"free": lit(1), "free_cap": "market_cap"},
    )
    remaining_weight = 1 - (col("size") - col("free")) * limit_multiple / col("size")
    scaling_factors = (
        with_group_aggregates(running_totals, portfolios, ["sector"])
        .groupBy("sector", "total_cap", "weight_limit")
        .agg(F.max(remaining_weight / col("free_cap")).alias("weight_per_cap"))
    )
    return with_group_aggregates(holdings, scaling_factors, ["sector"]).select(
        *holdings.columns,
        (col("market_cap") / col("total_cap")).alias("raw_weight"),
        "weight_limit",
        least("weight_limit", col("weight_per_cap") * col("market_cap")).alias(
            "weight"
        ),
    )


def peer_implied_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each company at its sector's median multiples and report the upside against its quoted price."""
    inputs = read_fundamentals(spark, data_dir)
    return compute_implied_prices(
        materialize_peer_metrics(*inputs, keep=PRICING_AMOUNTS), inputs.market_data
    )


def valuation_frontier_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each sector's companies into Pareto layers by P/E and return on equity."""
    return compute_pareto_layers(build_peer_set(*read_fundamentals(spark, data_dir)))


def capped_portfolio_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each sector's positively scored companies by market cap, with a limit per holding."""
    return compute_capped_weights(
        score_peers(
            build_peer_set(*read_fundamentals(spark, data_dir)), keep=["market_cap"]
        )
    )
