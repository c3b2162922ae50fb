"""Test repeated, corrected, batched and interrupted loads."""

from random import Random

import pytest
from pyspark.sql.functions import col

from peerworth import jobs
from peerworth.plans.ingest import full_run
from peerworth.plans.ingest.tolerant_load import TolerantLoader
from peerworth.schemas import CSV_LINES, INPUT_TABLES
from peerworth.sources.database import Database
from tests.compare import assert_same_rows, get_expected_result, to_sorted_tuples
from tests.stops import stopped_at
from tests.tables import make_csv_line_rows, read_rows, write_source_tables


def make_delivery(delivery_id: int, tickers: str, quoted_tickers: str) -> list[dict]:
    """Build a delivery with a company and a statement per letter of ``tickers`` and a quote per letter of ``quoted_tickers``."""
    return [
        *make_csv_line_rows(
            delivery_id,
            "companies",
            "ticker,name,sector",
            *(f"{t},{t} Ltd,S" for t in tickers),
        ),
        *make_csv_line_rows(
            delivery_id,
            "financials",
            "ticker,fiscal_year",
            *(f"{t},2025" for t in tickers),
        ),
        *make_csv_line_rows(
            delivery_id,
            "market_data",
            "ticker,price",
            *(f"{t},1" for t in quoted_tickers),
        ),
    ]


def test_reload_overwrites_only_the_reloaded_delivery(spark, tmp_path):
    def load(name: str, lines: list[dict]) -> list[tuple]:
        report_df = jobs.load_inputs(
            spark,
            write_source_tables(tmp_path / name, csv_lines=lines),
            f"{tmp_path}/out",
        )
        return to_sorted_tuples(
            report_df.select(
                "delivery_id", "status", "company_rows", "quote_rows", "orphan_rows"
            )
        )

    def read_stored_keys(table: str) -> list[tuple]:
        return to_sorted_tuples(
            jobs.run_sql(
                spark,
                f"{tmp_path}/out",
                f"SELECT delivery_id, ticker FROM delivered_{table}",
            )
        )

    initial_lines = (
        make_delivery(1, "AB", "AZ")
        + make_delivery(2, "C", "C")
        + make_delivery(3, "DD", "D")
    )
    expected = [
        (1, "loaded", 2, 2, 1),
        (2, "loaded", 1, 1, 0),
        (3, "rejected", 0, 0, 0),
    ]
    assert load("first", initial_lines) == load("again", initial_lines) == expected

    corrected_lines = make_delivery(1, "E", "") + make_delivery(2, "FF", "F")
    assert load("corrected", corrected_lines) == [
        (1, "loaded", 1, 0, 0),
        (2, "rejected", 0, 0, 0),
    ]
    assert read_stored_keys("companies") == [(1, "E"), (2, "C")]
    assert read_stored_keys("market_data") == [(2, "C")]


def test_tolerant_load_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    lines_df = Database(spark, odd_dir).read(CSV_LINES)
    is_header = col("line_no") == 1
    is_new = col("delivery_id") > 4
    for batch_filter in (~is_header & is_new, is_header, ~is_header, is_new):
        loader = TolerantLoader(Database(spark, tmp_path))
        loader.load(lines_df.where(batch_filter))

    outcomes = get_expected_result(odd_dir, "load_with_quarantine").to_pandas()
    for table in INPUT_TABLES:
        expected_loaded = outcomes.query(
            "outcome == 'loaded' and dataset == @table.name"
        )[["delivery_id", "line_no"]]
        assert_same_rows(
            loader.tables[table].read().select(*expected_loaded.columns),
            expected_loaded.itertuples(index=False),
        )
    expected_quarantined = outcomes.query(
        "outcome not in ('loaded', 'superseded')"
    ).merge(lines_df.toPandas())
    assert_same_rows(
        loader.quarantine.read(),
        expected_quarantined[[*CSV_LINES.columns, "outcome"]].itertuples(index=False),
    )
    rerun_df = jobs.load_with_quarantine(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, get_expected_result(odd_dir, "load_with_quarantine"))


def test_full_run_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    with stopped_at(Database, "replace", call=5):
        jobs.full_run_from_csv(spark, odd_dir, str(tmp_path))
    monkeypatch.setattr(full_run, "load_stage", lambda *_: pytest.fail("loaded twice"))
    with stopped_at(full_run, "write_bundle"):
        jobs.full_run_from_csv(spark, odd_dir, str(tmp_path))
    monkeypatch.setattr(
        full_run, "analytics_stage", lambda *_: pytest.fail("analysed twice")
    )
    assert_same_rows(
        jobs.full_run_from_csv(spark, odd_dir, str(tmp_path)),
        get_expected_result(odd_dir, "full_run_from_csv"),
    )


def test_full_run_restarts_when_deliveries_change(spark, tmp_path):
    old_dir, new_dir = (
        write_source_tables(tmp_path / t, csv_lines=make_delivery(1, t, t))
        for t in ("AB", "CD")
    )

    def run_and_get_ranked_tickers(data_dir: str) -> str:
        leaderboard_df = jobs.full_run_from_csv(spark, data_dir, f"{tmp_path}/out")
        return "".join(
            row.ticker for row in leaderboard_df.orderBy("position").collect()
        )

    assert run_and_get_ranked_tickers(old_dir) == "AB"
    assert run_and_get_ranked_tickers(new_dir) == "CD"


def test_register_delivery_numbers_lines_regardless_of_file_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    quote_lines = [
        "ticker,price",
        *(f"T{i},1" for i in Random(1).sample(range(1000), 1000)),
        "",
        "last,2",
    ]
    (tmp_path / "market_data.csv").write_text("\n".join(quote_lines))
    (tmp_path / "companies.csv").mkdir()
    for part in "ab":
        (tmp_path / "companies.csv" / f"{part}.csv").write_text(f"ticker\n{part}\n")

    for _ in range(2):
        jobs.register_delivery(spark, str(tmp_path), f"{tmp_path}/out", delivery_id=7)
    expected = make_csv_line_rows(7, "market_data", *quote_lines) + make_csv_line_rows(
        7, "companies", "ticker", "a", "b"
    )
    assert_same_rows(
        *(
            [row.values() for row in rows]
            for rows in (read_rows(f"{tmp_path}/out", "csv_lines"), expected)
        )
    )


def test_load_refresh_and_export_run_as_separate_jobs(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path / "in",
        csv_lines=make_delivery(1, "AB", "AZ") + make_delivery(2, "CC", "C"),
    )
    database_dir = f"{tmp_path}/database"
    report_df = jobs.load_deliveries(spark, source_dir, database_dir)
    assert to_sorted_tuples(report_df) == [
        ("companies", 2, 0),
        ("financials", 2, 0),
        ("market_data", 2, 1),
    ]
    jobs.refresh_analytics(spark, database_dir, database_dir)
    export_counts = dict(
        to_sorted_tuples(jobs.export_stored(spark, database_dir, f"{tmp_path}/export"))
    )
    assert (
        export_counts.pop("sector_benchmarks") == 1
        and list(export_counts.values()) == [2] * 4
    )
