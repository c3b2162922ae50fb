"""Estimate expected EBITDA margins with a two-way fixed effects model.

The least-squares model has one effect per ticker and one per sector and year. Demeaning eliminates the
ticker effects, leaving each sector a linear system with one equation per fiscal year. Spark aggregates
the coefficients over all companies, so only that small system is solved in a task. The fit is exact
and needs no iteration, even for an unbalanced panel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    size,
    sort_array,
    struct,
)

from peerworth.operators.frames import with_group_aggregates
from peerworth.operators.linear_systems import solve_per_group
from peerworth.operators.panel import with_sector, compute_yearly_metrics
from peerworth.schemas import STATEMENT_KEY
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

PLAUSIBLE_MARGIN_RANGE = (-100, 100)


def fit_margins(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Return actual and fitted EBITDA margins for listed companies' statements with a plausible margin."""
    margin = col("ebitda_margin")
    in_range_df = compute_yearly_metrics(financials).filter(
        margin.between(*PLAUSIBLE_MARGIN_RANGE)
    )
    ticker_margins = in_range_df.groupBy("ticker").agg(
        sort_array(collect_list(struct("fiscal_year", margin))).alias("margins"),
        avg(margin).alias("level"),
    )
    observations = materialize(with_sector(ticker_margins, companies)).select(
        "ticker",
        "sector",
        "level",
        col("margins.fiscal_year").alias("years"),
        inline("margins"),
    )
    ticker_window = Window.partitionBy("ticker")
    fitted = col("level") + col("effect") - avg("effect").over(ticker_window)
    return with_group_aggregates(
        observations, _solve_year_effects(observations), ["sector", "fiscal_year"]
    ).select(*STATEMENT_KEY, "sector", margin, fitted.alias("fitted_margin"))


def _solve_year_effects(observations: DataFrame) -> DataFrame:
    """Solve the normal equations. Tickers with the same set of years contribute identical coefficients."""
    on_diagonal = (col("unknown") == col("equation")).cast("int")
    normal_equations = (
        observations.groupBy("sector", "years", col("fiscal_year").alias("equation"))
        .agg(
            count("*").alias("tickers"),
            F.sum(col("ebitda_margin") - col("level")).alias("excess"),
        )
        .withColumn("unknown", explode("years"))
        .groupBy("sector", "equation", "unknown")
        .agg(
            F.sum(col("tickers") * (on_diagonal - 1 / size("years"))).alias(
                "coefficient"
            ),
            F.sum(col("excess") * on_diagonal).alias("target"),
        )
    )
    return solve_per_group(normal_equations, "sector").withColumnsRenamed(
        {"unknown": "fiscal_year", "value": "effect"}
    )


def expected_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each statement's expected margin from company and sector-year fixed effects."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return fit_margins(companies, financials)
