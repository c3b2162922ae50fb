"""Predict a company's price-to-book and sector from its financial statements.

Both models are cross-fitted: each fold is predicted by a model trained on the other folds, so a
company's own quote or label never leaks into the prediction it is compared with.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    sort_array,
    struct,
    transform,
    var_pop,
)

from peerworth.concurrency import parallel_map
from peerworth.functions.metrics import price_to_book
from peerworth.functions.numeric import clamp, round_half_even, row_sum
from peerworth.operators.frames import union_all, with_group_aggregates
from peerworth.operators.panel import (
    latest_year_subquery,
    select_quote_amounts,
    with_sector,
)
from peerworth.plans.models.features import (
    FEATURES,
    NUM_FOLDS,
    assign_statement_fold,
    build_model_terms,
    with_features,
    ensure_usable_folds,
)
from peerworth.plans.models.regressions import PREDICTION_DECIMALS, fit_ridge
from peerworth.scratch import materialize
from peerworth.sources.database import read_fundamentals

# Log price-to-book is clamped to this range so that an erroneous market cap cannot skew the fit.
LOG_PB_RANGE = (-4.0, 5.0)

# Long-run company features that are roughly independent, as naive Bayes assumes.
SECTOR_FEATURES = (
    "usual_growth",
    "usual_ebitda_margin",
    "usual_investment",
    "usual_asset_intensity",
    "usual_leverage",
)


def _build_latest_features(financials: DataFrame) -> DataFrame:
    latest_df = with_features(financials).filter(
        col("fiscal_year") == latest_year_subquery(financials)
    )
    return latest_df.withColumn("fold", assign_statement_fold())


def predict_price_to_book(
    companies: DataFrame, financials: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Predict price-to-book from fundamentals for every peer with positive equity."""
    peers = materialize(
        with_sector(
            _build_latest_features(financials).filter("total_equity > 0"), companies
        )
        .join(select_quote_amounts(market_data), "ticker", "left")
        .select(
            "ticker", "sector", "fold", price_to_book().alias("pb_ratio"), *FEATURES
        )
        .withColumn("label", clamp(log("pb_ratio"), *LOG_PB_RANGE))
    )
    terms = build_model_terms(peers)
    labelled = peers.filter(isnotnull("label"))
    fold = col("fold")
    models = parallel_map(
        peers.sparkSession,
        range(NUM_FOLDS),
        lambda test_fold: fit_ridge(labelled.filter(fold != test_fold), terms),
    )
    predictions = union_all(
        model.predict(peers.filter(fold == test_fold))
        for test_fold, model in models.items()
    )
    predicted_pb = exp(clamp("prediction", *LOG_PB_RANGE)).alias("predicted_pb")
    return predictions.select("ticker", "sector", "pb_ratio", predicted_pb)


def predict_sectors(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """Predict the sector of every latest-year statement, including orphans, with Gaussian naive Bayes.

    Null features are skipped in both training and prediction, which Spark ML's estimator does not support.
    """
    features_df = _build_latest_features(financials).select(
        "ticker", "fold", *SECTOR_FEATURES
    )
    examples = materialize(
        features_df.join(companies.select("ticker", "sector"), "ticker", "left")
    )
    examples = ensure_usable_folds(examples, isnotnull("sector"))

    def score_sector(profile: Column) -> Column:
        log_likelihood = row_sum(
            [
                _gaussian_log_density(col(name), profile[name])
                for name in SECTOR_FEATURES
            ]
        )
        log_odds = round_half_even(
            log(profile["members"]) + log_likelihood, 2 * PREDICTION_DECIMALS
        )
        return struct(log_odds.alias("log_odds"), profile["sector"].alias("sector"))

    def add_relative_odds(acc: Column, candidate: Column) -> Column:
        return acc + exp(candidate["log_odds"] - col("best.log_odds"))

    confidence = 1 / aggregate("options", lit(0.0), add_relative_odds)
    return (
        with_group_aggregates(examples, _fit_sector_distributions(examples), ["fold"])
        .withColumn("options", transform("profiles", score_sector))
        .withColumn("best", array_max("options"))
        .select(
            "ticker",
            "sector",
            col("best.sector").alias("predicted_sector"),
            round_half_even(confidence, PREDICTION_DECIMALS).alias("confidence"),
        )
    )


def _fit_sector_distributions(examples: DataFrame) -> DataFrame:
    """For each fold, estimate every sector's size and feature distributions from the other folds."""

    def fit_gaussian(name: str) -> Column:
        # Smooth the variance with one high-variance pseudo-observation so small sectors are not overconfident.
        spec = FEATURES[name]
        non_null_count = count(name)
        sum_of_squares = (
            coalesce(var_pop(name) * non_null_count, lit(0.0))
            + ((spec.high - spec.low) / 10) ** 2
        )
        mean = coalesce(avg(name), lit(spec.typical))
        return struct(
            mean.alias("mean"),
            (sum_of_squares / (non_null_count + 1)).alias("variance"),
        ).alias(name)

    other_folds = array_remove(lit(list(range(NUM_FOLDS))), col("fold"))
    return (
        examples.filter(isnotnull("sector"))
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "sector")
        .agg(count("*").alias("members"), *map(fit_gaussian, SECTOR_FEATURES))
        .groupBy("fold")
        .agg(
            sort_array(
                collect_list(struct("sector", "members", *SECTOR_FEATURES))
            ).alias("profiles")
        )
    )


def _gaussian_log_density(value: Column, gaussian: Column) -> Column:
    return (
        -(
            (value - gaussian["mean"]) ** 2 / gaussian["variance"]
            + log(gaussian["variance"])
        )
        / 2
    )


def fair_multiple_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price-to-book on fundamentals and predict a fair multiple for every peer."""
    return predict_price_to_book(*read_fundamentals(spark, data_dir))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from statements alone, to classify orphans and flag likely mislabelled companies."""
    companies, financials, _ = read_fundamentals(spark, data_dir)
    return predict_sectors(companies, financials)
