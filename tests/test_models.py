"""Test the models for held-out accuracy, data leakage and agreement with NumPy reference fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from peerworth import jobs
from peerworth.functions.draws import random_unit
from peerworth.operators import k_means
from peerworth.plans.models import regressions
from peerworth.plans.models.anomalies import score_statement_anomalies
from peerworth.plans.models.forecasts import loss_probabilities, predicted_revenues
from peerworth.plans.models.imputation import impute_statements
from peerworth.plans.models.second_opinions import (
    predict_price_to_book,
    predict_sectors,
)
from peerworth.plans.models.structure import (
    compute_principal_components,
    assign_style_clusters,
)
from peerworth.schemas import (
    AMOUNT_COLUMNS,
    PERCENTILE_COLUMNS,
    RANKED_METRICS,
    STATEMENT_KEY,
)
from peerworth.sources.database import read_fundamentals
from tests import small_market
from tests.compare import assert_same_rows, get_expected_result
from tests.tables import read_rows, write_source_tables

STATEMENT_KEY_COLUMNS = list(STATEMENT_KEY)


@pytest.fixture
def inputs(spark, sample_dir):
    return read_fundamentals(spark, sample_dir)


def load_company_metrics(data_dir: str) -> pd.DataFrame:
    companies = pd.DataFrame(read_rows(data_dir, "companies"))
    return get_expected_result(data_dir, "compute_metrics").to_pandas().merge(companies)


def scale_columns_where(df, condition, factor: float, *columns: str):
    """Multiply ``columns`` by ``factor`` in the rows that match ``condition``."""
    return df.withColumns(
        {name: col(name) * when(condition, factor).otherwise(1) for name in columns}
    )


def create_profiles_df(spark, *percentiles: float):
    rows = [
        (f"T{i}", "S", *[percentile] * 9) for i, percentile in enumerate(percentiles)
    ]
    return spark.createDataFrame(rows, ["ticker", "sector", *PERCENTILE_COLUMNS])


def test_forecasts_cover_every_eligible_company(spark, data_dir):
    recent_metrics = (
        load_company_metrics(data_dir)
        .query("fiscal_year >= 2024")
        .eval("target_year = fiscal_year + 1")
    )
    key_columns = ["ticker", "target_year"]
    revenues = jobs.revenue_forecast(spark, data_dir).toPandas()
    assert_same_rows(
        revenues[key_columns].values,
        recent_metrics.query("revenue > 0")[key_columns].values,
    )
    assert revenues.predicted_revenue.between(0, np.inf, inclusive="neither").all()
    risks = jobs.loss_risk_model(spark, data_dir).toPandas()
    assert_same_rows(
        risks[key_columns].values,
        recent_metrics.dropna(subset="net_income")[key_columns].values,
    )
    assert risks.loss_probability.between(0, 1).all()


def test_revenue_forecast_beats_naive_baseline(spark, sample_dir):
    holdout = (
        jobs.revenue_forecast(spark, sample_dir).toPandas().query("actual_revenue > 0")
    )
    errors = np.log(
        holdout[["predicted_revenue", "prior_revenue"]].div(
            holdout.actual_revenue, axis=0
        )
    ).abs()
    assert errors.predicted_revenue.median() <= 0.7 * errors.prior_revenue.median()


def test_loss_risk_model_has_high_auc_and_is_calibrated(spark, sample_dir):
    holdout = jobs.loss_risk_model(spark, sample_dir).dropna().toPandas()
    probabilities = holdout.loss_probability.to_numpy()
    is_loss = holdout.actual_loss.to_numpy()
    assert (probabilities[is_loss][:, None] > probabilities[~is_loss]).mean() >= 0.9
    assert probabilities.mean() == pytest.approx(is_loss.mean(), abs=0.03)


@pytest.mark.parametrize("forecast", [predicted_revenues, loss_probabilities])
def test_forecasts_do_not_leak_target_year_data(inputs, forecast):
    perturbed_df = scale_columns_where(
        inputs.financials, col("fiscal_year") == 2025, -1.5, *AMOUNT_COLUMNS
    ).repartition(5)
    results = [
        forecast(inputs.companies, df).where("target_year = 2025")
        for df in (inputs.financials, perturbed_df)
    ]
    assert_same_rows(*(df.select("ticker", df.columns[-1]) for df in results))


def test_fair_multiple_and_sector_predictions_cover_every_eligible_company(
    spark, data_dir
):
    peers = get_expected_result(data_dir, "current_peers").to_pandas()
    fair_multiples = jobs.fair_multiple_model(spark, data_dir).toPandas()
    assert sorted(fair_multiples.ticker) == sorted(
        peers.query("total_equity > 0").ticker
    )
    assert fair_multiples.predicted_pb.between(0, np.inf, inclusive="neither").all()
    sectors = jobs.sector_classifier(spark, data_dir).toPandas()
    assert sorted(sectors.ticker) == sorted(
        get_expected_result(data_dir, "latest_statements")["ticker"].to_pylist()
    )
    assert (
        sectors.predicted_sector.isin(peers.sector).all()
        and sectors.confidence.between(0, 1).all()
    )


def test_fair_multiple_beats_sector_median_baseline(spark, sample_dir):
    holdout = (
        jobs.fair_multiple_model(spark, sample_dir).toPandas().query("pb_ratio > 0")
    )
    baseline = holdout.groupby("sector").pb_ratio.transform("median")
    errors = [
        np.log(prediction / holdout.pb_ratio).abs().mean()
        for prediction in (holdout.predicted_pb, baseline)
    ]
    assert errors[0] <= 0.9 * errors[1]


def test_classifier_beats_majority_class_baseline(spark, sample_dir):
    holdout = jobs.sector_classifier(spark, sample_dir).dropna().toPandas()
    accuracy = (holdout.sector == holdout.predicted_sector).mean()
    assert accuracy >= holdout.sector.value_counts(normalize=True).max() + 0.3
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_own_quote_and_label_do_not_leak_into_company_prediction(inputs):
    companies, financials, market_data = inputs
    before = (
        predict_price_to_book(*inputs).where("pb_ratio > 0").orderBy("ticker").first()
    )
    is_target = col("ticker") == before.ticker
    for quotes_df in (
        scale_columns_where(market_data, is_target, 30, "market_cap"),
        market_data.where(~is_target),
    ):
        after = (
            predict_price_to_book(companies, financials, quotes_df)
            .where(is_target)
            .first()
        )
        assert (
            after.predicted_pb == before.predicted_pb
            and after.pb_ratio != before.pb_ratio
        )

    relabelled_df = companies.withColumn(
        "sector", when(is_target, "Other").otherwise(col("sector"))
    )
    predictions = (
        predict_sectors(df, financials).where(is_target).drop("sector")
        for df in (companies, relabelled_df)
    )
    assert_same_rows(*predictions)


@pytest.mark.parametrize("numbers", [range(10), (2, 9, 12, 14, 17, 28, 30, 31, 43, 44)])
def test_classifier_handles_identical_financials(spark, tmp_path, numbers):
    tickers = [f"T{number}" for number in numbers]
    data_dir = write_source_tables(
        tmp_path,
        companies=[
            small_market.make_company(ticker, ticker, "Only") for ticker in tickers
        ],
        financials=[small_market.make_statement(ticker, 2025) for ticker in tickers],
    )
    assert_same_rows(
        jobs.sector_classifier(spark, data_dir),
        [(ticker, "Only", "Only", 1.0) for ticker in tickers],
    )


@pytest.mark.parametrize(
    "job", [jobs.revenue_forecast, jobs.loss_risk_model, jobs.fair_multiple_model]
)
def test_models_return_finite_predictions_on_small_dataset(spark, small_dir, job):
    predictions = job(spark, small_dir).toPandas().iloc[:, -1]
    assert len(predictions) > 0 and np.isfinite(predictions).all()


@pytest.mark.parametrize(
    "job", [jobs.loss_risk_model, jobs.revenue_forecast, jobs.style_clusters]
)
def test_models_run_in_session_with_observed_metrics(spark, odd_dir, job):
    """Using an ``Observation`` makes the session unserializable, along with any fitted model that references it."""
    spark.range(1).observe(Observation(), count("*")).collect()
    assert job(spark, odd_dir).toArrow().num_rows > 0


def test_expected_margins_match_least_squares_fit(spark, data_dir):
    observations = load_company_metrics(data_dir).query("-100 <= ebitda_margin <= 100")
    expected = []
    for sector, rows in observations.groupby("sector"):
        design_matrix = pd.get_dummies(
            rows[STATEMENT_KEY_COLUMNS].astype(str)
        ).to_numpy(float)
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix, rows.ebitda_margin, rcond=1e-9)[0]
        )
        expected += zip(
            rows.ticker,
            rows.fiscal_year,
            [sector] * len(rows),
            rows.ebitda_margin,
            fitted,
        )
    assert_same_rows(jobs.expected_margins(spark, data_dir), expected, tolerance=1e-7)


def test_percentile_factors_match_leading_eigenvectors(spark, data_dir):
    points = (
        get_expected_result(data_dir, "comparative_valuation")
        .to_pandas()[list(PERCENTILE_COLUMNS)]
        .dropna()
    )
    variances, eigenvectors = np.linalg.eigh(points.cov())
    expected = []
    for component in (1, 2, 3):
        loadings, variance = eigenvectors[:, -component], variances[-component]
        loadings *= np.sign(loadings[np.abs(loadings).argmax()])
        expected += [
            (component, *pair, variance, variance / variances.sum())
            for pair in zip(RANKED_METRICS, loadings)
        ]
    assert_same_rows(jobs.percentile_factors(spark, data_dir), expected)


def test_pca_requires_two_distinct_points(spark):
    assert (
        compute_principal_components(
            create_profiles_df(spark, 100 / 3, 100 / 3, 100 / 3)
        ).count()
        == 0
    )
    assert (
        compute_principal_components(create_profiles_df(spark, 10.0, 20.0)).count()
        == 27
    )


def test_style_clusters_converge_with_low_inertia(spark, data_dir):
    result = (
        jobs.style_clusters(spark, data_dir).toPandas().set_index("ticker").sort_index()
    )
    valuation = (
        get_expected_result(data_dir, "comparative_valuation")
        .to_pandas()
        .set_index("ticker")
        .sort_index()
    )
    points = valuation[list(PERCENTILE_COLUMNS)].dropna()
    assignments = result.dropna()
    assert result.sector.equals(valuation.sector) and assignments.index.equals(
        points.index
    )
    assert assignments.cluster_id.unique().tolist() == [1, 2, 3, 4, 5, 6]

    centroids = points.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments.distance,
        distances[range(len(points)), assignments.cluster_id.astype(int) - 1],
    )
    assert (assignments.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 0.46 * (
        (points - points.mean()) ** 2
    ).sum().sum()


def test_style_clusters_are_independent_of_row_order(spark, sample_dir):
    valuation_df = jobs.comparative_valuation(spark, sample_dir)
    assert_same_rows(
        assign_style_clusters(valuation_df),
        assign_style_clusters(
            valuation_df.repartition(5, "roe").sortWithinPartitions("roa")
        ),
    )


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark):
    result = assign_style_clusters(create_profiles_df(spark, 50.0, 10.0, 50.0)).select(
        "ticker", "cluster_id", "distance"
    )
    assert_same_rows(result, [("T0", 1, 0.0), ("T1", 2, 0.0), ("T2", 1, 0.0)])


def test_imputation_fills_nulls_and_preserves_reported_values(spark, data_dir):
    result = (
        jobs.impute_missing_amounts(spark, data_dir)
        .toPandas()
        .set_index(STATEMENT_KEY_COLUMNS)
        .sort_index()
    )
    reported = (
        get_expected_result(data_dir, "finite_statements")
        .to_pandas()
        .set_index(STATEMENT_KEY_COLUMNS)
        .sort_index()
    )
    amounts = result[list(AMOUNT_COLUMNS)]
    pd.testing.assert_frame_equal(
        amounts.where(reported.notna()), reported, check_exact=True
    )
    assert amounts.isna().sum().sum() <= 0.02 * reported.isna().sum().sum()
    imputed_flags = (result.from_own_years + "," + result.from_peers).str.get_dummies(
        ","
    )[list(AMOUNT_COLUMNS)]
    assert imputed_flags.astype(bool).equals(amounts.notna() & reported.isna())


def test_imputation_recovers_masked_amounts(inputs):
    masked_columns = {
        name: when(random_unit(7, name, *STATEMENT_KEY_COLUMNS) > 0.05, col(name))
        for name in AMOUNT_COLUMNS
    }
    dfs = [inputs.financials, inputs.financials.withColumns(masked_columns)]
    dfs.append(impute_statements(inputs.companies, dfs[1]))
    original, masked, imputed = (
        df.toPandas()
        .set_index(STATEMENT_KEY_COLUMNS)
        .sort_index()[list(AMOUNT_COLUMNS)]
        for df in dfs
    )
    errors = (imputed / original - 1).abs().where(masked.isna()).median()
    assert errors.revenue < 0.06 and errors.total_assets < 0.08 and errors.max() < 0.25


def test_every_statement_is_ranked_by_anomaly_score(spark, data_dir):
    scores = (
        jobs.statement_anomaly_scores(spark, data_dir)
        .toPandas()
        .sort_values("review_rank")
    )
    assert scores.review_rank.tolist() == list(
        range(1, len(read_rows(data_dir, "financials")) + 1)
    )
    assert scores.anomaly_score.dropna().is_monotonic_decreasing


def test_injected_anomalies_rank_near_top(inputs):
    random_value = random_unit(3, "slip", *STATEMENT_KEY_COLUMNS)
    corrupted_df = scale_columns_where(
        scale_columns_where(
            inputs.financials, random_value < 0.003, 100, "total_assets"
        ),
        random_value > 0.997,
        50,
        "capex",
    )
    injected_df = inputs.financials.where(~random_value.between(0.003, 0.997)).dropna()
    scores_df = score_statement_anomalies(inputs.companies, corrupted_df)
    ranks = scores_df.join(injected_df, STATEMENT_KEY_COLUMNS).toPandas().review_rank
    assert len(ranks) > 10 and (ranks <= 0.03 * scores_df.count()).mean() >= 0.9


def test_fair_multiple_captures_sixty_sector_effects_with_near_constant_features(
    spark, tmp_path
):
    multiples = {f"S{n}": 2.0 for n in range(58)} | {"Cheap": 0.5, "Dear": 8.0}
    members = [
        (f"{s}-{n}", s)
        for s, multiple in multiples.items()
        for n in range(20 if multiple == 2 else 19)
    ]
    data_dir = write_source_tables(
        tmp_path,
        companies=[
            small_market.make_company(ticker, ticker, sector)
            for ticker, sector in members
        ],
        financials=[
            small_market.make_statement(t, 2025, revenue=100 + n * 1e-9)
            for n, (t, _) in enumerate(members)
        ],
        market_data=[
            small_market.make_quote(ticker, 10 * multiples[sector])
            for ticker, sector in members
        ],
    )
    fair_multiples = jobs.fair_multiple_model(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        fair_multiples.predicted_pb, fair_multiples.pb_ratio, rtol=0.15
    )


def test_forecasts_capture_growth_and_risk_of_smallest_of_sixty_sectors(
    spark, tmp_path
):
    members = [
        (f"S{s}-{n}", f"S{s}") for s in range(60) for n in range(9 if s == 59 else 10)
    ]
    # Each sector gets one new company. Their financials are identical, so sector is the only distinguishing feature.
    second_year_overrides = {"S59": {"revenue": 150, "net_income": -1}}
    new_companies = [(f"S{i}", f"S{i}") for i in range(60)]
    data_dir = write_source_tables(
        tmp_path,
        companies=[
            small_market.make_company(ticker, ticker, sector)
            for ticker, sector in members + new_companies
        ],
        financials=[
            *(small_market.make_statement(ticker, 2024) for ticker, _ in members),
            *(
                small_market.make_statement(
                    ticker, 2025, **second_year_overrides.get(sector, {})
                )
                for ticker, sector in members
            ),
            *(small_market.make_statement(ticker, 2025) for ticker, _ in new_companies),
        ],
    )

    def predict_for_new_companies(job) -> pd.Series:
        return (
            job(spark, data_dir)
            .where("ticker NOT LIKE '%-%'")
            .toPandas()
            .set_index("ticker")
            .iloc[:, -1]
        )

    revenues = predict_for_new_companies(jobs.revenue_forecast)
    risks = predict_for_new_companies(jobs.loss_risk_model)
    assert revenues["S59"] > 140 and revenues.drop("S59").max() < 101
    assert risks["S59"] > 10 * risks.drop("S59").max()


def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(regressions, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(k_means, "MAX_PASSES", 1)
    for job in (jobs.loss_risk_model, jobs.style_clusters):
        with pytest.raises(RuntimeError, match="still moving"):
            job(spark, sample_dir)


def test_sector_shrinkage_weight_increases_smoothly_with_sector_size(spark, tmp_path):
    members = [
        (f"S{size}-{n}", f"S{size}") for size in (1, 29, 30) for n in range(size)
    ]
    data_dir = write_source_tables(
        tmp_path,
        companies=[
            small_market.make_company(ticker, ticker, sector)
            for ticker, sector in members
        ],
        financials=[
            small_market.make_statement(ticker, 2025)
            for ticker, _ in [*members, ("orphan", None)]
        ],
    )
    weights_df = (
        jobs.statement_anomaly_scores(spark, data_dir)
        .select("sector", "sector_weight")
        .distinct()
    )
    assert_same_rows(
        weights_df, [(None, 0.0), ("S1", 1 / 11), ("S29", 29 / 39), ("S30", 30 / 40)]
    )
