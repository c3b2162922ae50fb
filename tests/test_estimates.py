"""Test that the sketch-based jobs match the exact results within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd

from peerworth import jobs
from peerworth.plans.prices.providers import DELAY_QUANTILES, estimate_ticker_coverage
from peerworth.plans.valuation.estimates import BAND_QUANTILES
from peerworth.schemas import ALL_METRICS, PERCENTILE_COLUMNS
from tests.compare import get_expected_result, to_sorted_tuples
from tests.tables import read_rows


def assert_quantiles(
    estimates: pd.Series,
    values: pd.Series,
    quantiles: dict[str, float],
    rank_error: float,
) -> None:
    for name, quantile in quantiles.items():
        assert (values == estimates[name]).any()
        assert (values < estimates[name]).sum() <= (quantile + rank_error) * len(
            values
        ) + 1
        assert (values <= estimates[name]).sum() >= (quantile - rank_error) * len(
            values
        ) - 1
    assert estimates[list(quantiles)].is_monotonic_increasing


def test_sector_quantiles(spark, data_dir):
    key_columns = ["sector", "fiscal_year", "metric"]
    result = (
        jobs.approx_sector_quantiles(spark, data_dir).toPandas().set_index(key_columns)
    )
    metrics = (
        get_expected_result(data_dir, "compute_metrics")
        .to_pandas()
        .merge(pd.DataFrame(read_rows(data_dir, "companies")))
    )
    groups = (
        metrics.melt(key_columns[:2], list(ALL_METRICS), "metric")
        .dropna()
        .groupby(key_columns)
        .value
    )
    assert len(result) == groups.ngroups
    for group, values in groups:
        assert result.value_count[group] == len(values)
        assert_quantiles(result.loc[group], values, BAND_QUANTILES, 0.005)


def test_valuation_scores(spark, data_dir):
    result = (
        jobs.approx_valuation_scores(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    exact = (
        get_expected_result(data_dir, "comparative_valuation")
        .to_pandas()
        .set_index("ticker")
        .sort_index()
    )
    assert result.sector.equals(exact.sector)
    np.testing.assert_allclose(
        result[list(PERCENTILE_COLUMNS)], exact[list(PERCENTILE_COLUMNS)], atol=0.5
    )
    np.testing.assert_allclose(result.composite_score, exact.composite_score, atol=1.1)


def test_quote_coverage(spark, data_dir):
    result = (
        jobs.approx_quote_coverage(spark, data_dir)
        .toPandas()
        .fillna({"provider": "unnamed"})
    )
    quotes = (
        get_expected_result(data_dir, "usable_quotes")
        .to_pandas()
        .fillna({"provider": "unnamed"})
    )
    daily_tickers = (
        quotes.groupby(["provider", "quote_date"]).ticker.agg(list).to_dict()
    )
    assert len(result) == len(daily_tickers)
    for row in result.itertuples():
        assert row.quote_count == len(daily_tickers[row.provider, row.quote_date])
        for estimate, window_days in ((row.day_tickers, 1), (row.trailing_tickers, 30)):
            dates = [
                row.quote_date - timedelta(days=offset) for offset in range(window_days)
            ]
            exact = len(
                set().union(
                    *(daily_tickers.get((row.provider, day), []) for day in dates)
                )
            )
            assert abs(estimate - exact) <= max(1, 0.04 * exact)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    quotes_df = spark.range(60_000).selectExpr(
        "id AS quote_id",
        "string(id) AS ticker",
        "1D AS price",
        "'p' AS provider",
        "make_timestamp_ntz(2026, 5, 1 + id div 20000, 9, 0, 0) AS quoted_at",
    )
    reordered_df = quotes_df.union(quotes_df).orderBy("ticker", ascending=False)
    estimates = to_sorted_tuples(estimate_ticker_coverage(quotes_df.coalesce(1)))
    assert (
        estimates
        == to_sorted_tuples(estimate_ticker_coverage(reordered_df.coalesce(1)))
        == to_sorted_tuples(estimate_ticker_coverage(reordered_df))
    )
    np.testing.assert_allclose(
        [row[-1] for row in estimates], [20_000, 40_000, 60_000], rtol=0.04
    )


def test_feed_delays(spark, data_dir):
    key_columns = ["provider", "month_start"]
    result = (
        jobs.approx_feed_delays(spark, data_dir)
        .toPandas()
        .fillna({"provider": "unnamed"})
        .set_index(key_columns)
    )
    feed = (
        pd.DataFrame(read_rows(data_dir, "quote_feed"))
        .drop_duplicates("quote_id")
        .dropna(subset="quoted_at")
    )
    delays = (feed.received_at - feed.quoted_at) // pd.Timedelta(microseconds=1) / 1e6
    groups = delays.groupby(
        [
            feed.provider.fillna("unnamed"),
            feed.quoted_at.dt.to_period("M").dt.start_time.dt.date,
        ]
    )
    assert len(result) == groups.ngroups
    for group, values in groups:
        assert (result.message_count[group], result.max_delay[group]) == (
            len(values),
            values.max(),
        )
        assert_quantiles(result.loc[group], values, DELAY_QUANTILES, 0.0005)
