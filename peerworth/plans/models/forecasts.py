"""Forecast next year's revenue and probability of a loss.

Both forecasts cover two years: the latest, whose known outcome serves as a holdout set, and the
following year. Each target year has its own model, trained only on earlier years.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, lead, log, struct, when

from peerworth.concurrency import parallel_map
from peerworth.functions.numeric import (
    clamp,
    finite_or_null,
    is_positive,
    positive_or_null,
)
from peerworth.operators.frames import union_all
from peerworth.operators.panel import with_sector, ticker_year_window
from peerworth.plans.models.features import (
    MAX_ABS_LOG_GROWTH,
    build_model_terms,
    with_features,
)
from peerworth.plans.models.regressions import RegressionModel, fit_logistic, fit_ridge
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

GROWTH_FEATURES = ("growth", "usual_growth", "size", "operating_margin")
RISK_FEATURES = (
    *GROWTH_FEATURES,
    "net_margin",
    "usual_net_margin",
    "cash_margin",
    "leverage",
)


def _build_next_year_examples(
    companies: DataFrame,
    financials: DataFrame,
    amount_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Return listed companies' features with the current amount (``now``) and the ``target_year`` amount (``next``)."""
    next_statement = lead(struct("fiscal_year", "stored")).over(ticker_year_window())
    target_year = col("fiscal_year") + 1
    examples = with_features(financials.withColumn("stored", col(amount_col))).select(
        "ticker",
        target_year.alias("target_year"),
        col(amount_col).alias("now"),
        when(
            next_statement["fiscal_year"] == target_year, next_statement["stored"]
        ).alias("next"),
        *feature_cols,
    )
    return with_sector(examples, companies)


def _predict_walk_forward(
    examples: DataFrame,
    financials: DataFrame,
    fit_model: Callable[[DataFrame, Sequence[Column]], RegressionModel],
) -> DataFrame:
    """Return the examples for both target years, each with a ``prediction`` from a model fitted on earlier years."""
    examples, year_col = materialize(examples), col("target_year")
    latest_year = financials.agg(F.max("fiscal_year")).first()[0] or 0

    def predict_year(target_year: int) -> DataFrame:
        training = examples.filter((year_col < target_year) & isnotnull("label"))
        return fit_model(training, build_model_terms(training)).predict(
            examples.filter(year_col == target_year)
        )

    return union_all(
        parallel_map(
            examples.sparkSession, (latest_year, latest_year + 1), predict_year
        ).values()
    )


def predicted_revenues(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Predict revenue as prior-year revenue times the growth from a ridge regression pooled across companies."""
    examples = _build_next_year_examples(
        companies, financials, "revenue", GROWTH_FEATURES
    ).filter(is_positive("now"))
    log_growth_bounds = -MAX_ABS_LOG_GROWTH, MAX_ABS_LOG_GROWTH
    labelled = examples.withColumn(
        "label", clamp(log(positive_or_null("next")) - log("now"), *log_growth_bounds)
    )
    growth_factor = exp(clamp("prediction", *log_growth_bounds))
    return _predict_walk_forward(labelled, financials, fit_ridge).select(
        "ticker",
        "target_year",
        col("now").alias("prior_revenue"),
        col("next").alias("actual_revenue"),
        (col("now") * growth_factor).alias("predicted_revenue"),
    )


def loss_probabilities(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Predict the probability of negative net income with a logistic regression pooled across companies."""
    examples = _build_next_year_examples(
        companies, financials, "net_income", RISK_FEATURES
    ).filter(isnotnull("now"))
    labelled = examples.withColumn("label", (finite_or_null("next") < 0).cast("double"))
    return _predict_walk_forward(labelled, financials, fit_logistic).select(
        "ticker",
        "target_year",
        (col("label") == 1).alias("actual_loss"),
        col("prediction").alias("loss_probability"),
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's next annual revenue, with a held-out test on the latest year."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return predicted_revenues(companies, financials)


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's probability of a loss next year, to flag potential value traps."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return loss_probabilities(companies, financials)
