"""Tests for metrics, benchmarks, scores and reports against hand-calculated results for a small market."""

import pytest

from peerworth import jobs
from peerworth.operators.frames import filter_by_keys
from peerworth.operators.panel import compute_yearly_metrics
from peerworth.schemas import FINANCIALS, INPUT_TABLES, METRICS, PERCENTILE_COLUMNS
from peerworth.sources.database import Database
from tests import small_market
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.tables import write_source_tables


def collect_by_key(df, *key_cols: str) -> dict:
    return {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in df.collect()
    }


def test_metrics(spark, small_dir):
    metrics = collect_by_key(
        jobs.compute_metrics(spark, small_dir), "ticker", "fiscal_year"
    )
    assert len(metrics) == 12
    assert metrics["A1", 2025][15:] == pytest.approx(
        (25, 20, 8, 10, 5, 0.5, 2, 10, 20, 9.6, 2, 5)
    )
    assert [metrics[ticker, 2025].revenue_growth for ticker in ("A2", "A3", "A4")] == [
        25,
        -50,
        None,
    ]
    assert [metrics["B1", year].revenue_growth for year in (2023, 2024, 2025)] == [
        None,
        0,
        50,
    ]
    assert metrics["A4", 2025].current_ratio is None
    assert [metrics[ticker, 2025].pe_ratio for ticker in ("A3", "A4", "ZZ")] == [
        -10,
        None,
        20,
    ]
    assert metrics["A1", 2024].pe_ratio is None and metrics["C1", 2024].pe_ratio is None


def test_growth_is_null_for_missing_revenue_when_fill_is_disabled(spark, small_dir):
    metrics_df = compute_yearly_metrics(
        Database(spark, small_dir).read(FINANCIALS), fill_revenue=False
    )
    assert (
        to_sorted_tuples(
            filter_by_keys(metrics_df, ticker="B1").select("revenue_growth")
        )
        == [(None,)] * 3
    )
    assert (
        filter_by_keys(metrics_df, ticker="A2", fiscal_year=2025).first().revenue_growth
        == 25
    )


def test_benchmarks(spark, small_dir):
    benchmarks = collect_by_key(jobs.peer_benchmarks(spark, small_dir), "sector")
    assert set(benchmarks) == {"X", "Y"}
    sector_x = benchmarks["X"]
    assert (
        sector_x.pe_ratio_mean,
        sector_x.pe_ratio_median,
        sector_x.roe_mean,
        sector_x.roe_median,
    ) == (10, 20, 7.5, 10)
    assert (
        sector_x.revenue_growth_mean,
        sector_x.revenue_growth_median,
        sector_x.pb_ratio_mean,
    ) == (0, 25, 1.67)


def test_percentiles_and_scores(spark, small_dir):
    high, low = 250 / 3, 100 / 3
    tied_scores = (high, 50.0, high, 62.5, 62.5, 62.5, 62.5, high, high, -2.8)
    expected = [
        ("A1", *tied_scores),
        ("A2", *tied_scores),
        ("A3", low, 100.0, low, 25.0, 25.0, 25.0, 25.0, low, low, -27.8),
        ("A4", None, None, None, 100.0, 100.0, 100.0, 100.0, None, None, None),
        ("B1", *[100.0] * 9, 0.0),
    ]
    valuation_df = jobs.comparative_valuation(spark, small_dir)
    assert_same_rows(
        valuation_df.select("ticker", *PERCENTILE_COLUMNS, "composite_score"), expected
    )


def test_leaderboard_breaks_ties_by_ticker_and_sorts_null_scores_last(spark, small_dir):
    leaderboard = jobs.valuation_ledger(spark, small_dir).orderBy("position").collect()
    assert [row.ticker for row in leaderboard] == ["B1", "A1", "A2", "A3", "A4"]
    assert (
        leaderboard[-1].quality_score,
        leaderboard[-1].value_score,
        leaderboard[-1].direction,
    ) == (400 / 6, 0, None)


def test_valuation_map_bubble_sizes(spark, small_dir):
    points = collect_by_key(jobs.valuation_map(spark, small_dir), "ticker")
    assert [points[ticker].bubble_size for ticker in ("A1", "A3", "A4")] == [
        10,
        None,
        10,
    ]


@pytest.mark.parametrize(
    ("sector", "text", "tickers"),
    [
        (None, "ALPHA", "A1 A2"),
        ("ALL", "%", "A3"),
        (None, "", "A1 A2 A3 A4 B1 C1 D1"),
        ("Z", "1", "C1 D1"),
        ("x", "", ""),
    ],
)
def test_search(spark, small_dir, sector, text, tickers):
    assert (
        sorted(
            collect_by_key(
                jobs.company_search(spark, small_dir, sector, text), "ticker"
            )
        )
        == tickers.split()
    )


def test_single_ticker_kpi_sheet_is_scored_against_full_sector(spark, small_dir):
    (sheet,) = jobs.kpi_sheet_labels(spark, small_dir, ticker="A3").collect()
    assert (sheet.title, sheet.subtitle) == (
        "Loss 100% Co (A3)",
        "X · India · FY2025 results",
    )
    assert (sheet.composite_score, sheet.pe_ratio, sheet.current_ratio) == (
        "-27.8",
        "-10.0x",
        "2.00x",
    )
    assert sheet.cap_label == "100"


def test_company_missing_latest_year_has_ratios_but_no_benchmark(spark, small_dir):
    rows = collect_by_key(
        jobs.company_vs_sector(spark, small_dir, ticker="C1"), "metric"
    )
    assert (rows["roe"].fiscal_year, rows["roe"].value, rows["roe"].sector_mean) == (
        2024,
        10,
        None,
    )


def test_history_is_sorted_by_fiscal_year_ascending(spark, small_dir):
    history = jobs.company_history(spark, small_dir, ticker="B1").collect()
    assert [row.fiscal_year for row in history] == [2023, 2024, 2025]


def test_in_place_refresh_overwrites_derived_tables_and_preserves_inputs(
    spark, tmp_path
):
    data_dir = write_source_tables(tmp_path, **small_market.TABLES)
    database = Database(spark, data_dir)
    original_inputs = [to_sorted_tuples(database.read(table)) for table in INPUT_TABLES]
    spark.range(99).write.parquet(database.path(METRICS))

    first_report = to_sorted_tuples(jobs.refresh_analytics(spark, data_dir, data_dir))
    assert [row[:2] for row in first_report] == [
        ("comparative_valuation", 5),
        ("metrics", 12),
        ("sector_benchmarks", 2),
    ]
    assert (
        to_sorted_tuples(jobs.refresh_analytics(spark, data_dir, data_dir))
        == first_report
    )
    assert spark.read.parquet(database.path(METRICS)).columns == METRICS.columns
    assert [
        to_sorted_tuples(database.read(table)) for table in INPUT_TABLES
    ] == original_inputs
