"""Tests that streaming jobs match their reference results regardless of batching, failures and restarts."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from peerworth import jobs
from peerworth.jobs import JOBS
from peerworth.schemas import DERIVED_TABLES
from peerworth.sources.database import Database
from peerworth.sources.partitioned import PartitionedTable
from peerworth.sources.snapshots import SnapshotTable
from peerworth.streaming.runner import TriggerConfig
from tests import odd_tables, small_market
from tests.compare import assert_same_rows, get_expected_result, to_sorted_tuples
from tests.stops import stopped_at
from tests.tables import append_parquet_file, write_source_tables

FEED_TABLES = ("csv_lines", "quote_feed", "filing_feed", "company_feed")
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# The write at which to inject a failure for each job: partway through its second micro-batch, after other writes.
FAILURE_POINTS = {
    "stream_delivery_ingest": (SnapshotTable, "upsert", 6),
    "stream_quote_archive": (PartitionedTable, "append", 4),
    "stream_daily_bars": (PartitionedTable, "append", 2),
    "stream_live_multiples": (SnapshotTable, "replace", 2),
    "stream_valuation_alerts": (PartitionedTable, "append", 2),
    "stream_stale_quotes": (SnapshotTable, "replace", 2),
    "stream_filing_reaction": (PartitionedTable, "append", 4),
    "stream_refresh_valuation": (SnapshotTable, "replace", 11),
}


def write_static_tables(data_dir, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        if name not in FEED_TABLES:
            append_parquet_file(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_handles_out_of_order_batches_and_restart_after_failure(spark, tmp_path, name):
    tables = odd_tables.generate_source_tables(seed=2)
    data_dir = write_static_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")

    def append_batch(batch_index: int) -> None:
        for feed in FEED_TABLES:
            append_parquet_file(data_dir, feed, tables[feed][batch_index::3])

    append_batch(0)
    append_batch(1)
    with stopped_at(*FAILURE_POINTS[name]):
        JOBS[name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    append_batch(2)
    assert_same_rows(
        JOBS[name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH),
        get_expected_result(data_dir, name),
    )

    append_batch(1)
    assert_same_rows(
        JOBS[name](spark, data_dir, output_dir), get_expected_result(data_dir, name)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_bars", "daily_bars"),
        ("stream_valuation_alerts", "valuation_alerts"),
        ("stream_stale_quotes", "quote_silences"),
        ("stream_filing_reaction", "filing_reactions"),
    ],
)
def test_feed_in_arrival_order_does_not_rewrite_old_partitions(
    spark, tmp_path, name, table
):
    tables = odd_tables.generate_source_tables(seed=3)
    data_dir = write_static_tables(tmp_path / "in", tables)
    output_dir = tmp_path / "out"

    def run_date_range(start: date, end: date):
        for feed in ("quote_feed", "filing_feed"):
            append_parquet_file(
                data_dir,
                feed,
                [
                    row
                    for row in tables[feed]
                    if start <= row["received_at"].date() < end
                ],
            )
        assert_same_rows(
            JOBS[name](spark, data_dir, str(output_dir)),
            get_expected_result(data_dir, name),
        )
        return set((output_dir / f"{table}.parquet").glob("*=2026-09-0[1-5]/part-*"))

    old_partition_files = run_date_range(date.min, date(2026, 9, 15))
    assert (
        old_partition_files
        and run_date_range(date(2026, 9, 15), date(2026, 9, 16)) == old_partition_files
    )
    assert run_date_range(date(2026, 9, 16), date.max) == old_partition_files


def test_late_quote_retracts_only_alert_of_day(spark, tmp_path):
    def make_quote(quote_id: int, hour: int, price: float) -> dict:
        time_offsets = {
            "quoted_at": timedelta(hours=hour),
            "received_at": timedelta(hours=30),
        }
        message = {"quote_id": quote_id, "ticker": odd_tables.HOT, "price": price}
        return message | {
            name: odd_tables.START_TIME + offset
            for name, offset in time_offsets.items()
        }

    tables = odd_tables.generate_source_tables(seed=1) | {
        "quote_feed": [make_quote(1, 10, 1.0), make_quote(2, 28, 20.0)]
    }
    tables["companies"] = [{"ticker": odd_tables.HOT, "name": "Hot", "sector": "Big"}]
    data_dir = write_source_tables(tmp_path / "in", **tables)

    def run_alerts_job() -> list[tuple]:
        alerts_df = jobs.stream_valuation_alerts(spark, data_dir, f"{tmp_path}/out")
        return to_sorted_tuples(alerts_df.select("quote_id", "from_zone", "to_zone"))

    assert run_alerts_job() == [(2, "cheap", "fair")]
    append_parquet_file(data_dir, "quote_feed", [make_quote(3, 20, 20.0)])
    assert run_alerts_job() == [(3, "cheap", "fair")]


def make_quote_message(
    quote_id: int,
    ticker: str,
    price: float,
    quoted_at: datetime = odd_tables.START_TIME,
) -> dict:
    return small_market.make_quote(ticker, price) | {
        "quote_id": quote_id,
        "quoted_at": quoted_at,
        "received_at": odd_tables.START_TIME,
    }


def test_quote_on_max_date_does_not_fail_stream(spark, tmp_path):
    timestamps = {
        "filed_at": datetime(9999, 12, 30),
        "received_at": odd_tables.START_TIME,
    }
    filing = (
        small_market.make_statement("A1", 2025)
        | {"filing_id": 1, "kind": "report"}
        | timestamps
    )
    data_dir = write_source_tables(
        tmp_path,
        filing_feed=[filing],
        quote_feed=[make_quote_message(1, "A1", 7, datetime(9999, 12, 31))],
    )
    assert to_sorted_tuples(
        jobs.stream_filing_reaction(spark, data_dir).select("filing_id", "price_after")
    ) == [(1, 7)]


def test_single_quote_rewrites_only_affected_partitions(spark, tmp_path):
    initial_quotes = [
        make_quote_message(quote_id, ticker, 20)
        for quote_id, ticker in enumerate(("A1", "A2", "A3", "B1"))
    ]
    data_dir = write_source_tables(
        tmp_path / "in", quote_feed=initial_quotes, **small_market.TABLES
    )
    output_dir = tmp_path / "out"

    def read_new_values(table: str, column: str) -> set:
        new_files = (
            set(output_dir.glob(f"{table}.snapshots/*/*/*.parquet")) - existing_files
        )
        return {
            value
            for path in new_files
            for value in pq.read_table(path)[column].to_pylist()
        }

    for quotes in ([], [make_quote_message(9, "B1", 99)]):
        existing_files = set(output_dir.rglob("*.parquet"))
        append_parquet_file(data_dir, "quote_feed", quotes)
        for name in ("stream_refresh_valuation", "stream_live_multiples"):
            assert_same_rows(
                JOBS[name](spark, data_dir, str(output_dir)),
                get_expected_result(data_dir, name),
            )

    assert read_new_values("metrics", "fiscal_year") == {2025}
    assert (
        read_new_values("comparative_valuation", "sector")
        == read_new_values("sector_benchmarks", "sector")
        == {"Y"}
    )
    assert (
        read_new_values("market_data", "ticker")
        == read_new_values("live_multiples", "ticker")
        == {"B1"}
    )


@pytest.mark.parametrize("stop", [3, 4])
def test_sector_change_completes_after_failure_and_restart(spark, tmp_path, stop):
    data_dir = write_source_tables(tmp_path, **small_market.TABLES)
    jobs.stream_refresh_valuation(spark, data_dir, data_dir)
    cdc_fields = {
        "change_id": 1,
        "kind": "upsert",
        "effective_at": odd_tables.START_TIME,
        "received_at": odd_tables.START_TIME,
    }
    append_parquet_file(
        data_dir,
        "company_feed",
        [small_market.make_company("B1", "Moved", "X") | cdc_fields],
    )
    with stopped_at(SnapshotTable, "replace", stop):
        jobs.stream_refresh_valuation(spark, data_dir, data_dir)
    jobs.stream_refresh_valuation(spark, data_dir, data_dir)

    jobs.refresh_analytics(spark, data_dir, f"{data_dir}/rebuilt")
    for table in DERIVED_TABLES:
        assert_same_rows(
            *(
                Database(spark, location).read(table)
                for location in (data_dir, f"{data_dir}/rebuilt")
            )
        )
