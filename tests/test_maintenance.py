"""Test stored tables under repeated, batched and interrupted updates."""

import pytest

from peerworth import jobs
from peerworth.definitions import get_definition
from peerworth.functions.draws import hash_bucket
from peerworth.operators.panel import build_metric_panel
from peerworth.plans.maintenance.merges import (
    COMPANY_MERGE,
    FILING_MERGE,
    QUOTE_MERGE,
    MergedTable,
)
from peerworth.plans.maintenance.metric_changes import (
    compute_metric_changes,
    merge_changes,
)
from peerworth.schemas import FILING_FEED, METRICS
from peerworth.scratch import materialize
from peerworth.sources.database import Database
from tests import odd_tables, small_market
from tests.compare import (
    assert_same_rows,
    get_expected_result,
    run_sql,
    to_sorted_tuples,
)
from tests.tables import write_source_tables


@pytest.mark.parametrize(
    ("merge", "result", "usable"),
    [
        (COMPANY_MERGE, "merge_company_changes", "usable_changes"),
        (FILING_MERGE, "merge_filings", "usable_filings"),
        (QUOTE_MERGE, "merge_quotes", "usable_quotes"),
    ],
)
def test_feed_merge_is_idempotent_and_independent_of_batching(
    spark, odd_dir, tmp_path, merge, result, usable
):
    source, (id_column,) = Database(spark, odd_dir), merge.feed.key
    for bucket in (2, 0, 1, 0):
        table = MergedTable(merge, source, Database(spark, tmp_path))
        table.apply(source.read(merge.feed).filter(hash_bucket(3, id_column) == bucket))

    assert_same_rows(
        table.read().select(*merge.base.columns),
        get_expected_result(odd_dir, result).select(merge.base.columns),
    )
    rejects_query = f"SELECT {id_column} FROM {merge.feed.name} EXCEPT SELECT {id_column} FROM ({get_definition(usable)})"
    assert_same_rows(
        table.rejects.read().dropna(subset="reason").select(id_column),
        run_sql(odd_dir, rejects_query),
    )


def test_downstream_jobs_can_read_merged_tables(spark, odd_dir, tmp_path):
    for merge_job in (
        jobs.merge_company_changes,
        jobs.merge_filings,
        jobs.merge_quotes,
    ):
        merge_job(spark, odd_dir, str(tmp_path))
    expected = get_expected_result(odd_dir, "stream_refresh_valuation")
    assert_same_rows(
        jobs.comparative_valuation(spark, str(tmp_path)).select(*expected.column_names),
        expected,
    )


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    changes_df = jobs.incremental_metrics_refresh(spark, odd_dir, str(tmp_path))
    stored_df = Database(spark, tmp_path).snapshots(METRICS).read()
    market_data = Database(spark, odd_dir).fundamentals().market_data
    assert_same_rows(
        stored_df,
        build_metric_panel(jobs.merge_filings(spark, odd_dir), market_data).select(
            *METRICS.columns
        ),
    )
    assert_same_rows(merge_changes(stored_df, changes_df), stored_df)


def get_changes_from_filings(spark, data_dir, filings: list[dict]) -> list[tuple]:
    timestamps = {
        "filed_at": odd_tables.START_TIME,
        "received_at": odd_tables.START_TIME,
    }
    feed = [
        filing | timestamps | {"filing_id": filing_id}
        for filing_id, filing in enumerate(filings)
    ]
    source = Database(
        spark, write_source_tables(data_dir, filing_feed=feed, **small_market.TABLES)
    )
    _, financials, market_data = source.fundamentals()
    metrics_df = materialize(build_metric_panel(financials, market_data))
    changes_df = compute_metric_changes(
        metrics_df, financials, market_data, source.read(FILING_FEED)
    )
    return to_sorted_tuples(changes_df.select("ticker", "fiscal_year", "change_type"))


def test_restated_revenue_updates_next_year_growth(spark, tmp_path):
    filing = small_market.make_statement("A1", 2024, revenue=50) | {"kind": "report"}
    assert get_changes_from_filings(spark, tmp_path, [filing]) == [
        ("A1", 2024, "update"),
        ("A1", 2025, "update"),
    ]


def test_withdrawing_latest_year_updates_multiples_for_ticker_absent_from_feed(
    spark, tmp_path
):
    latest_rows = [
        row for row in small_market.TABLES["financials"] if row["fiscal_year"] == 2025
    ]
    assert ("C1", 2024, "update") in get_changes_from_filings(
        spark, tmp_path, [row | {"kind": "withdraw"} for row in latest_rows]
    )


def test_backfill_adds_missing_partitions_and_overwrites_only_requested_years(
    spark, odd_dir, tmp_path
):
    def list_part_files() -> set[str]:
        return {f"{path.parent.name}/{path.name}" for path in tmp_path.rglob("part-*")}

    expected = get_expected_result(odd_dir, "backfill_benchmark_history")
    jobs.backfill_benchmark_history(spark, odd_dir, str(tmp_path), years=[2020, 2024])
    initial_files = list_part_files()
    assert_same_rows(
        jobs.backfill_benchmark_history(spark, odd_dir, str(tmp_path)), expected
    )
    backfilled_files = list_part_files()
    assert initial_files < backfilled_files
    assert_same_rows(
        jobs.backfill_benchmark_history(spark, odd_dir, str(tmp_path), years=[2022]),
        expected,
    )
    assert {
        name.partition("/")[0] for name in list_part_files() ^ backfilled_files
    } == {"fiscal_year=2022"}


RESTATED_FILING = small_market.make_statement("A1", 2025, revenue=200) | {
    "filing_id": 1,
    "kind": "report",
    "filed_at": odd_tables.START_TIME,
    "received_at": odd_tables.START_TIME,
}


def read_stored_revenue_growth(spark, data_dir: str) -> float:
    query = (
        "SELECT revenue_growth FROM metrics WHERE ticker = 'A1' AND fiscal_year = 2025"
    )
    stored_row = (
        Database(spark, data_dir)
        .read(METRICS)
        .filter("ticker = 'A1' AND fiscal_year = 2025")
        .first()
    )
    assert to_sorted_tuples(jobs.run_sql(spark, data_dir, query)) == [
        (stored_row.revenue_growth,)
    ]
    return stored_row.revenue_growth


def test_reads_return_latest_table_version_regardless_of_writer(spark, tmp_path):
    data_dir = write_source_tables(
        tmp_path, filing_feed=[RESTATED_FILING], **small_market.TABLES
    )
    jobs.compute_metrics(spark, data_dir, data_dir)
    assert read_stored_revenue_growth(spark, data_dir) == 25
    assert jobs.incremental_metrics_refresh(spark, data_dir, data_dir).count() == 1
    assert read_stored_revenue_growth(spark, data_dir) == 100

    paths_before = set(tmp_path.rglob("*"))
    assert jobs.incremental_metrics_refresh(spark, data_dir, data_dir).count() == 0
    assert set(tmp_path.rglob("*")) == paths_before

    jobs.compute_metrics(spark, data_dir, data_dir)
    assert read_stored_revenue_growth(spark, data_dir) == 25
    jobs.merge_filings(spark, data_dir, data_dir)
    jobs.compute_metrics(spark, data_dir, data_dir)
    assert read_stored_revenue_growth(spark, data_dir) == 100


def test_incremental_refresh_rewrites_only_changed_years(spark, tmp_path):
    data_dir = write_source_tables(
        tmp_path, filing_feed=[RESTATED_FILING], **small_market.TABLES
    )
    jobs.incremental_metrics_refresh(spark, data_dir, data_dir)
    assert to_sorted_tuples(
        spark.read.parquet(f"{data_dir}/metrics.snapshots/2")
        .select("fiscal_year")
        .distinct()
    ) == [(2025,)]


def test_repaired_sector_labels_are_used_by_subsequent_runs(spark, tmp_path):
    companies = [
        *small_market.TABLES["companies"],
        small_market.make_company("ZZ", "Misspelt", " x"),
    ]
    data_dir = write_source_tables(
        tmp_path, **small_market.TABLES | {"companies": companies}
    )
    repaired_rows = to_sorted_tuples(
        jobs.repair_sector_labels(spark, data_dir, data_dir).select(
            "ticker", "clean_sector", "new_score"
        )
    )
    rerun_df = jobs.repair_sector_labels(spark, data_dir, data_dir)
    assert (
        repaired_rows[-1][:2] == ("ZZ", "X")
        and to_sorted_tuples(rerun_df.select("ticker", "sector", "old_score"))
        == repaired_rows
    )
    assert (
        to_sorted_tuples(rerun_df.select("ticker", "clean_sector", "new_score"))
        == repaired_rows
    )
