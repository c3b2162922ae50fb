"""Rank statements by anomaly score within their sector's baseline, for manual review.

The baseline is the median and interquartile range of each measure, both of which are robust to
outliers. The measures are scale-free ratios and their changes since the company's previous
statement, so unit and sign errors are detected even when they violate no validation rule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from peerworth.functions.numeric import round_half_even, row_mean
from peerworth.operators.frames import (
    unpivot_metrics,
    with_group_aggregates,
    nullify_non_finite,
)
from peerworth.operators.ordered import with_row_number
from peerworth.operators.panel import ticker_year_window
from peerworth.schemas import AMOUNT_COLUMNS, STATEMENT_KEY
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

RATIO_DEFINITIONS = {
    "ebitda_margin": ("ebitda", "revenue"),
    "depreciation": ("ebitda - ebit", "revenue"),
    "interest_and_tax": ("ebit - net_income", "revenue"),
    "cash_conversion": ("operating_cash_flow - ebitda", "revenue"),
    "investment": ("capex", "revenue"),
    "asset_turnover": ("revenue", "total_assets"),
    "equity_share": ("total_equity", "total_assets"),
    "other_liabilities": ("total_assets - total_equity - total_debt", "revenue"),
    "cash_share": ("cash_and_equiv", "current_assets"),
    "short_term_burden": ("current_liabilities", "current_assets"),
}
CHANGE_ONLY_AMOUNTS = ("revenue", "shares_outstanding")
MEASURES = (
    *RATIO_DEFINITIONS,
    *(f"{name}_jump" for name in (*RATIO_DEFINITIONS, *CHANGE_ONLY_AMOUNTS)),
)

# Sector statistics are shrunk toward the market's, which count as this many sector observations.
MARKET_PRIOR_WEIGHT = 10

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the deviation, so that near-constant measures do not produce inflated z-scores.
MIN_DEVIATION = 0.03


def score_statement_anomalies(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Return each statement's anomaly score, most extreme measure and review rank.

    The score is the root mean square of the measures' robust z-scores: about 1 for a typical
    statement, and null if all measures are null. ``sector_weight`` is the sector's weight in the
    main measure's baseline. The market has the remaining weight, or all of it for an orphan statement.
    """
    measures_df = materialize(
        _compute_measures(financials).join(
            companies.select("ticker", "sector"), "ticker", "left"
        )
    )
    z_scores = {
        n: (col(n) - col(f"{n}_centre")) / col(f"{n}_deviation") for n in MEASURES
    }
    score = sqrt(row_mean([col(name) * col(name) for name in MEASURES]))
    is_max_abs_z = {name: F.abs(name) == col("greatest") for name in MEASURES}
    scores = (
        with_group_aggregates(
            measures_df, _compute_sector_stats(measures_df), ["sector"]
        )
        .withColumns(z_scores)
        .withColumn("greatest", greatest(*map(F.abs, MEASURES)))
        .select(
            *STATEMENT_KEY,
            "sector",
            round_half_even(score, 4).alias("anomaly_score"),
            coalesce(*(when(is_max_abs_z[n], n) for n in MEASURES)).alias(
                "main_measure"
            ),
            coalesce(*(when(is_max_abs_z[n], col(n)) for n in MEASURES)).alias(
                "main_z"
            ),
            coalesce(
                *(when(is_max_abs_z[n], col(f"{n}_weight")) for n in MEASURES)
            ).alias("sector_weight"),
        )
    )
    review_order = [desc_nulls_last("anomaly_score"), *STATEMENT_KEY]
    return with_row_number(materialize(scores), [], review_order, "review_rank")


def _compute_sector_stats(measures_df: DataFrame) -> DataFrame:
    """Compute each sector's ``<measure>_centre``, ``_deviation`` and ``_weight`` in one pass over the statements.

    Measures are on a log scale, so binning them to three decimals keeps the histograms small.
    """
    binned_df = unpivot_metrics(measures_df, ["sector"], MEASURES).withColumn(
        "value", round_half_even("value", 3)
    )
    histograms = materialize(binned_df.groupBy("sector", "metric", "value").count())
    quartiles = percentile("value", [0.25, 0.5, 0.75], col("count"))
    weight = when(
        isnotnull("sector"), F.sum("count") / (F.sum("count") + MARKET_PRIOR_WEIGHT)
    ).otherwise(0.0)
    sector_stats = histograms.groupBy("sector", "metric").agg(
        quartiles.alias("own"), weight.alias("weight")
    )
    market_stats = histograms.groupBy("metric").agg(quartiles.alias("market"))
    blended = zip_with(
        "own",
        "market",
        lambda sector_q, market_q: market_q + col("weight") * (sector_q - market_q),
    )
    deviation = greatest((blended[2] - blended[0]) / NORMAL_IQR, lit(MIN_DEVIATION))
    return (
        sector_stats.join(market_stats, "metric")
        .groupBy("sector")
        .pivot("metric", list(MEASURES))
        .agg(
            F.max(blended[1]).alias("centre"),
            F.max(deviation).alias("deviation"),
            F.max("weight").alias("weight"),
        )
    )


def _compute_measures(financials: DataFrame) -> DataFrame:
    """Compute each statement's measures. ``asinh`` is log-like but also handles zero and negative values."""
    levels = {
        name: asinh(10 * try_divide(expr(numerator), denominator))
        for name, (numerator, denominator) in RATIO_DEFINITIONS.items()
    }
    levels |= {name: asinh(1000 * col(name)) for name in CHANGE_ONLY_AMOUNTS}
    deltas = {
        f"{name}_jump": col(name) - lag(name).over(ticker_year_window())
        for name in levels
    }
    statements = nullify_non_finite(financials, AMOUNT_COLUMNS)
    return (
        statements.withColumns(levels)
        .withColumns(deltas)
        .select(*STATEMENT_KEY, *MEASURES)
    )


def statement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statements against their sector's baseline and rank the anomalies for review."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return score_statement_anomalies(companies, financials)
