"""Incrementally maintain the input tables and the three derived tables from all three feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from peerworth.concurrency import parallel_map
from peerworth.operators.frames import broadcast_if_small, union_all
from peerworth.operators.panel import PANEL_COLUMNS, build_metric_panel, with_sector
from peerworth.operators.peers import benchmarks, build_peer_set, score_peers
from peerworth.plans.maintenance.merges import (
    COMPANY_MERGE,
    FILING_MERGE,
    QUOTE_MERGE,
    MergeSpec,
    MergedTable,
)
from peerworth.plans.maintenance.metric_changes import apply_changes, diff_metrics
from peerworth.schemas import (
    COMPARATIVE_VALUATION,
    METRICS,
    PRICE_METRICS,
    SECTOR_BENCHMARKS,
    STATEMENT_KEY,
)
from peerworth.scratch import materialize, scratch_scope
from peerworth.sources.database import Database, Fundamentals, get_output_database
from peerworth.sources.snapshots import SnapshotTable
from peerworth.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_MERGES = (COMPANY_MERGE, FILING_MERGE, QUOTE_MERGE)


class LiveValuation:
    """Merges each micro-batch into stored copies of the inputs and updates the derived tables for its tickers.

    Metrics are recomputed for the affected tickers and their sectors are re-ranked; files for other years and
    sectors are not rewritten. A change in the latest fiscal year affects every company and triggers a full rebuild.

    A batch replayed after a restart must detect the same changes. The stored valuation identifies a ticker's
    previous sector and the stored metrics identify the previous latest year, so these two are written last.
    """

    def __init__(self, source: Database, target: Database):
        self._inputs = {merge: MergedTable(merge, source, target) for merge in _MERGES}
        self.benchmarks = target.snapshots(SECTOR_BENCHMARKS)
        self.valuation = target.snapshots(COMPARATIVE_VALUATION)
        self.metrics = target.snapshots(METRICS)

    def is_built(self) -> bool:
        """Return whether all three derived tables exist."""
        return all(
            table.is_stored()
            for table in (self.benchmarks, self.valuation, self.metrics)
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch in which each row holds one message, in the column named after its feed."""

        def merge_feed(merge: MergeSpec) -> None:
            messages = batch_df.filter(isnotnull(merge.feed.name)).select(
                f"{merge.feed.name}.*"
            )
            if not messages.isEmpty():
                self._inputs[merge].apply(messages)

        parallel_map(batch_df.sparkSession, _MERGES, merge_feed)
        inputs = self._merged_inputs()
        latest_year = _get_latest_year(inputs.financials)
        if latest_year != _get_latest_year(self.metrics.read()) or not self.is_built():
            self.rebuild()
        else:
            tickers = batch_df.select(
                coalesce(*(f"{merge.feed.name}.ticker" for merge in _MERGES)).alias(
                    "ticker"
                )
            )
            self._update(
                inputs, broadcast_if_small(materialize(tickers.distinct())), latest_year
            )

    @scratch_scope()
    def rebuild(self) -> None:
        """Fully recompute the three derived tables from the merged inputs."""
        inputs = self._merged_inputs()
        self.benchmarks.replace(
            benchmarks(
                self.valuation.replace(
                    score_peers(build_peer_set(*inputs), keep=PANEL_COLUMNS)
                )
            )
        )
        self.metrics.replace(build_metric_panel(inputs.financials, inputs.market_data))

    def _merged_inputs(self) -> Fundamentals:
        return Fundamentals(
            *(
                self._inputs[merge].read().select(*merge.base.columns)
                for merge in _MERGES
            )
        )

    def _update(
        self, inputs: Fundamentals, tickers: DataFrame, latest_year: int | None
    ) -> None:
        def filter_to_tickers(df: DataFrame) -> DataFrame:
            return df.join(tickers, "ticker", "left_semi")

        companies, financials, market_data = map(filter_to_tickers, inputs)
        panel = materialize(
            build_metric_panel(financials, market_data, quoted_year=latest_year)
        )
        updated_peers = with_sector(
            panel.filter(col("fiscal_year") == latest_year), companies
        )
        sectors = union_all(
            df.select("sector")
            for df in (updated_peers, filter_to_tickers(self.valuation.read()))
        )
        sectors = broadcast_if_small(materialize(sectors.distinct()))

        existing_peers = self.valuation.read(self.valuation.parts_of(sectors)).join(
            sectors, "sector", "left_semi"
        )
        peers = (
            existing_peers.join(tickers, "ticker", "left_anti")
            .select(*updated_peers.columns)
            .union(updated_peers)
        )
        ranked = materialize(score_peers(peers, keep=PANEL_COLUMNS))
        _overwrite_sectors(self.benchmarks, sectors, benchmarks(ranked))
        _overwrite_sectors(self.valuation, sectors, ranked)
        apply_changes(
            self.metrics,
            materialize(diff_metrics(filter_to_tickers(self.metrics.read()), panel)),
        )


def _get_latest_year(df: DataFrame) -> int | None:
    return df.agg(F.max("fiscal_year")).first()[0]


def _overwrite_sectors(
    table: SnapshotTable, sectors: DataFrame, replacement_df: DataFrame
) -> None:
    partitions = table.parts_of(sectors)
    table.replace(
        table.read(partitions)
        .join(sectors, "sector", "left_anti")
        .unionByName(replacement_df),
        partitions,
    )


def stream_refresh_valuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep metrics, benchmarks and scores up to date as company changes, filings and quotes stream in."""
    source = Database(spark, data_dir)
    target = get_output_database(spark, output_dir)
    live_valuation = LiveValuation(source, target)
    messages = union_all(
        source.stream(merge.feed, pace.files_per_batch).select(
            struct("*").alias(merge.feed.name)
        )
        for merge in _MERGES
    )
    run_stream(messages, live_valuation.apply, target, "refresh_valuation", pace)
    if not live_valuation.is_built():
        live_valuation.rebuild()
    valuation_df = live_valuation.valuation.read()
    return valuation_df.select(
        *STATEMENT_KEY,
        "sector",
        "revenue_growth",
        "roe",
        *PRICE_METRICS,
        "composite_score",
    )
