"""Tests for generated load-test data: value distributions, determinism and compatibility with the loader."""

from datetime import date

import numpy as np
import pandas as pd

from peerworth import jobs
from peerworth.plans.export.input_files import read_input_files
from peerworth.plans.sample_data.generation import generate_statements, seeded
from peerworth.schemas import COMPANIES, FINANCIALS, MARKET_DATA, SECTOR_ASSUMPTIONS
from peerworth.sources.database import Database
from peerworth.sources.deliveries import Deliveries, read_delivery
from tests.compare import (
    assert_same_rows,
    get_expected_result,
    run_sql,
    to_sorted_tuples,
)


def assert_spans_range(values: pd.Series, low: float, high: float) -> None:
    """Assert that the min, mean and max match the range's bounds and midpoint, within 4% of its width."""
    tolerance = 0.04 * (high - low)
    np.testing.assert_allclose(
        [values.min(), values.mean(), values.max()],
        [low, (low + high) / 2, high],
        atol=tolerance,
    )


def test_seed_companies(spark, sample_dir):
    seeds_df = jobs.seed_companies(spark, sample_dir)
    select_list = (
        "ticker, name, sector, sector, 'India', 'INR', margin, growth, debt_eq"
    )
    expected = run_sql(
        sample_dir,
        f"SELECT {select_list} FROM companies JOIN sector_assumptions USING (sector)",
    )
    assert_same_rows(
        seeds_df.drop("base_revenue", "base_shares"), to_sorted_tuples(expected)
    )
    seeds_pdf = seeds_df.toPandas()
    assert_spans_range(seeds_pdf.base_revenue, 800, 45000)
    assert_spans_range(seeds_pdf.base_shares, 10, 250)


def test_statement_ratios_span_expected_ranges(spark, sample_dir):
    seeds_pdf = jobs.seed_companies(spark, sample_dir).toPandas()
    pdf = (
        jobs.expand_statements(spark, sample_dir)
        .toPandas()
        .merge(seeds_pdf)
        .sort_values(["ticker", "fiscal_year"])
    )
    assert (
        pdf.fiscal_year.tolist() == [2021, 2022, 2023, 2024, 2025] * len(seeds_pdf)
        and pdf.notna().all().all()
    )
    assert pdf.shares_outstanding.equals(pdf.base_shares)
    np.testing.assert_allclose(
        pdf.total_assets,
        pdf.eval("total_equity + total_debt + 0.15 * revenue"),
        atol=0.2,
    )

    first_year_pdf = pdf.query("fiscal_year == 2021")
    assert first_year_pdf.revenue.equals(first_year_pdf.base_revenue.round(1))
    assert (
        (first_year_pdf.total_equity / first_year_pdf.revenue)
        .between(0.9 * 1.05, 1.4 * 1.18)
        .all()
    )
    assert_spans_range(
        pdf.groupby("ticker").revenue.pct_change() / pdf.growth, 0.7, 1.3
    )
    assert_spans_range(pdf.groupby("ticker").total_equity.pct_change(), 0.05, 0.18)
    expected_ranges = {
        "ebitda / revenue / margin": (0.85, 1.15),
        "ebit / ebitda": (0.75, 0.9),
        "net_income / ebit": (0.55, 0.75),
        "operating_cash_flow / ebitda": (0.6, 0.85),
        "total_debt / total_equity / debt_eq": (0.8, 1.2),
        "cash_and_equiv / revenue": (0.05, 0.18),
        "current_assets / revenue": (0.35, 0.55),
        "current_liabilities / revenue": (0.22, 0.38),
        "capex / revenue": (0.04, 0.09),
    }
    for formula, bounds in expected_ranges.items():
        assert_spans_range(pdf.eval(formula), *bounds)


def test_random_values_depend_only_on_seed_and_company(spark, odd_dir):
    companies, assumptions = map(
        Database(spark, odd_dir).read, (COMPANIES, SECTOR_ASSUMPTIONS)
    )

    def generate_rows(df, seed):
        return set(
            to_sorted_tuples(
                generate_statements(seeded(df, assumptions, seed), seed=seed)
            )
        )

    all_rows = generate_rows(companies, 42)
    assert (
        set()
        < generate_rows(companies.where("sector = 'Big'").repartition(5), 42)
        < all_rows
    )
    assert not generate_rows(companies, 43) & all_rows


def test_quotes_are_derived_from_latest_earnings_per_company(spark, data_dir):
    pe_bands = run_sql(
        data_dir,
        "SELECT ticker, pe_low, pe_high FROM companies JOIN sector_assumptions USING (sector)",
    )
    expected_pdf = (
        get_expected_result(data_dir, "newest_metrics")
        .to_pandas()
        .merge(pe_bands.to_pandas())
    )
    quotes_pdf = jobs.derive_quotes(spark, data_dir).toPandas()
    pdf = quotes_pdf.merge(expected_pdf)
    assert len(pdf) == len(quotes_pdf) == len(expected_pdf) and set(pdf.as_of_date) == {
        date(2026, 7, 30)
    }
    assert pdf.target_pe.between(pdf.pe_low, pdf.pe_high).all()
    expected_price = (
        pdf.net_income / pdf.shares_outstanding.replace(0, np.nan) * pdf.target_pe
    ).clip(lower=5)
    np.testing.assert_array_equal(pdf.price, expected_price.round(2))
    np.testing.assert_array_equal(
        pdf.market_cap, (expected_price * pdf.shares_outstanding).round(1)
    )


def test_generated_files_round_trip_through_strict_parser(spark, sample_dir, tmp_path):
    written_dfs = {
        FINANCIALS: jobs.expand_statements(spark, sample_dir, str(tmp_path)),
        MARKET_DATA: jobs.derive_quotes(spark, sample_dir, str(tmp_path)),
    }
    deliveries = Deliveries(read_delivery(spark, str(tmp_path), delivery_id=1))
    for table, df in written_dfs.items():
        parsed_df = deliveries.scan(table).where("status = 'ok'")
        assert_same_rows(
            parsed_df.select(*table.columns), df.select(*table.columns), tolerance=0
        )


def test_sample_database_scores_every_company(spark, data_dir, tmp_path):
    count = jobs.seed_companies(spark, data_dir).count()
    report_df = jobs.build_sample_database(spark, data_dir, str(tmp_path))
    assert to_sorted_tuples(report_df) == [
        ("companies", count, 0),
        ("financials", 5 * count, 0),
        ("market_data", count, 0),
    ]
    assert [df.count() for df in read_input_files(spark, str(tmp_path))] == [
        count,
        5 * count,
        count,
    ]
    assert jobs.valuation_ledger(spark, str(tmp_path)).dropna().count() == count
