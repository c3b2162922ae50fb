"""Query plan tests for the shuffle counts, predicate pushdown and column pruning that the jobs rely on at scale."""

import re

import pytest

from peerworth import jobs
from peerworth.operators.frames import with_group_aggregates
from peerworth.operators.panel import build_metric_panel
from peerworth.plans.maintenance.merges import FILING_MERGE
from peerworth.schemas import FILING_FEED, FINANCIALS
from peerworth.scratch import materialize
from peerworth.sources.database import Database, read_fundamentals
from tests.plans import checked_plans, get_physical_plan


@pytest.fixture(autouse=True)
def _unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.usefixtures("as_if_large")
def test_metrics_shuffle_statements_and_quotes_once_each(spark, sample_dir):
    _, financials, market_data = read_fundamentals(spark, sample_dir)
    assert count_shuffles(build_metric_panel(financials, market_data)) == 2


def test_trends_avoid_window_and_push_down_ticker_filter(spark, sample_dir):
    plan = get_physical_plan(jobs.company_trends(spark, sample_dir, ticker="ABC"))
    (scan,) = re.findall(r"FileScan.*financials\.parquet.*", plan)
    assert (
        "Window" not in plan and "EqualTo(ticker,ABC)" in scan and "capex" not in scan
    )


def test_streaks_read_three_columns_and_shuffle_once(spark, sample_dir):
    streaks_df = jobs.growth_streaks(spark, sample_dir)
    assert (
        "ReadSchema: struct<ticker:string,fiscal_year:int,revenue:double>"
        in get_physical_plan(streaks_df)
    )
    assert count_shuffles(streaks_df) == 1


def test_csv_lines_are_parsed_without_a_shuffle(spark, sample_dir):
    assert count_shuffles(jobs.csv_scan_financials(spark, sample_dir)) == 0


def test_small_merge_shuffles_only_affected_rows(spark, sample_dir):
    merged_df = FILING_MERGE.applied(
        *map(Database(spark, sample_dir).read, (FINANCIALS, FILING_FEED))
    )
    assert count_shuffles(merged_df) == 1 and re.search(
        r"BroadcastHashJoin.*LeftAnti", get_physical_plan(merged_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_top_picks_apply_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit.*10, Partial",
        get_physical_plan(jobs.top_picks_per_sector(spark, odd_dir)),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("groups", "join"), [(10, "BroadcastHashJoin"), (1_000_000, "SortMergeJoin")]
)
def test_group_aggregates_are_broadcast_only_when_small(spark, groups, join):
    aggregates_df = spark.range(groups).selectExpr("id", "xxhash64(id) AS figure")
    assert join in get_physical_plan(
        with_group_aggregates(spark.range(5), aggregates_df, ["id"])
    )


def test_plan_check_rejects_cross_join(spark):
    with checked_plans(), pytest.raises(AssertionError):
        materialize(spark.range(2).join(spark.range(2).toDF("other")))
