"""Linear and logistic regression of a ``label`` on a list of terms, with an effect for every ``sector``.

Spark ML estimators fit the term weights. Sector effects are aggregated from the training data and joined
back, so the models scale to any number of sectors without collecting them to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, expr, lit, log

from peerworth.functions.numeric import round_half_even, total
from peerworth.operators.frames import join_null_safe, broadcast_if_small
from peerworth.scratch import materialize

# Floating-point sums depend on task completion order. Rounding masks the nondeterministic trailing digits.
PREDICTION_DECIMALS = 5
MAX_ITERATIONS = 1000

# Zero-effect pseudo-observations added to each sector, which shrink the effects of small sectors toward zero.
_PRIOR_PSEUDO_COUNT = 1


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge."""


class RegressionModel(NamedTuple):
    """A prediction ``formula`` over the terms and the sector ``effect``, with the materialized sector effects."""

    formula: Column
    effects: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Sectors not seen in training get an effect of zero."""
        input_df = df
        if self.effects is not None:
            input_df = join_null_safe(
                df, broadcast_if_small(self.effects), ["sector"]
            ).fillna({"effect": 0.0})
        return input_df.select(
            *df.columns,
            round_half_even(self.formula, PREDICTION_DECIMALS).alias("prediction"),
        )


def fit_ridge(training: DataFrame, terms: Sequence[Column]) -> RegressionModel:
    """Fit a lightly regularised ridge regression on sector-demeaned data. Predicts 0 if ``training`` is empty."""
    row_count, _, terms = _summarize_training_data(training, terms)
    if not row_count:
        return RegressionModel(lit(0.0))
    aggregates = (
        count("*").alias("members"),
        avg("label").alias("level"),
        array(*map(avg, terms)).alias("centre"),
    )
    sector_stats = materialize(training.groupBy("sector").agg(*aggregates))
    term_means = [col("centre")[i] for i in range(len(terms))]
    sector_size = col("members")
    weights = []
    if terms:
        demeaned_df = join_null_safe(
            training, broadcast_if_small(sector_stats), ["sector"]
        ).withColumn("label", expr("label - level"))
        estimator = LinearRegression(
            solver="normal", regParam=1e-4, standardization=False
        )
        weights = estimator.fit(
            _assemble_training_data(
                demeaned_df, [term - mean for term, mean in zip(terms, term_means)]
            )
        ).coefficients
    sector_intercept = col("level") - _weighted_sum(term_means, weights)
    intercept = sector_stats.agg(
        F.sum(sector_size * sector_intercept) / row_count
    ).first()[0]
    effect = (
        (sector_intercept - intercept)
        * sector_size
        / (sector_size + _PRIOR_PSEUDO_COUNT)
    )
    formula = _weighted_sum(terms, weights) + intercept + col("effect")
    return RegressionModel(
        formula, sector_stats.select("sector", effect.alias("effect"))
    )


def fit_logistic(training: DataFrame, terms: Sequence[Column]) -> RegressionModel:
    """Fit a logistic regression for P(label = 1). Single-class data yields the Laplace-smoothed base rate.

    A sector's effect is the log ratio of its observed odds to the odds predicted from the terms alone.
    """
    row_count, positive_count, terms = _summarize_training_data(training, terms)
    if positive_count in (0, row_count):
        return RegressionModel(lit((positive_count + 1) / (row_count + 2)))
    log_odds = log(lit(positive_count / (row_count - positive_count)))
    if terms:
        estimator = LogisticRegression(
            regParam=1e-4, standardization=False, maxIter=MAX_ITERATIONS
        )
        model = estimator.fit(_assemble_training_data(training, terms))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The logistic fit was still moving after {MAX_ITERATIONS} iterations."
            )
        log_odds = _weighted_sum(terms, model.coefficients) + model.intercept

    def smoothed_log_odds(probability: Column) -> Column:
        return log(
            (F.sum(probability) + _PRIOR_PSEUDO_COUNT)
            / (F.sum(1 - probability) + _PRIOR_PSEUDO_COUNT)
        )

    effect = smoothed_log_odds(col("label")) - smoothed_log_odds(_sigmoid(log_odds))
    effects = materialize(training.groupBy("sector").agg(effect.alias("effect")))
    return RegressionModel(_sigmoid(log_odds + col("effect")), effects)


def _summarize_training_data(
    training: DataFrame, terms: Sequence[Column]
) -> tuple[int, int, list[Column]]:
    """Return the row count, positive label count and non-constant terms. Constant terms carry no information."""
    variation_checks = (F.min(term) < F.max(term) for term in terms)
    row_count, positive_count, *varying_flags = training.agg(
        count("*"), count_if(col("label") == 1), *variation_checks
    ).first()
    return (
        row_count,
        positive_count,
        [term for term, is_varying in zip(terms, varying_flags) if is_varying],
    )


def _assemble_training_data(training: DataFrame, terms: Sequence[Column]) -> DataFrame:
    return training.select("label", array_to_vector(array(*terms)).alias("features"))


def _weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    return total(
        [
            lit(0.0),
            *(
                term * float(weight)
                for term, weight in zip(terms, weights, strict=True)
            ),
        ]
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
