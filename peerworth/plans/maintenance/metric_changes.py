"""Incrementally update the stored metrics after new filings, recomputing only the affected tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from peerworth.operators.panel import build_metric_panel
from peerworth.plans.maintenance.merges import FILING_MERGE
from peerworth.schemas import ALL_METRICS, FILING_FEED, METRICS, STATEMENT_KEY
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.snapshots import SnapshotTable


def compute_metric_changes(
    metrics: DataFrame,
    financials: DataFrame,
    market_data: DataFrame,
    filings: DataFrame,
) -> DataFrame:
    """Return the inserts, updates and deletes that the filings cause in the metrics table.

    A filing affects all years of its ticker, because growth metrics depend on prior years. Valuation
    multiples apply to the latest fiscal year, so if that year changes, every ticker with a statement
    in the old or new latest year is also affected.
    """
    statements = FILING_MERGE.applied(financials, filings)
    old_latest_year, new_latest_year = (
        df.agg(F.max("fiscal_year")).first()[0] for df in (metrics, statements)
    )
    affected_tickers = FILING_MERGE.changes(filings).select("ticker")
    if new_latest_year != old_latest_year:
        latest_year_metrics = metrics.filter(
            col("fiscal_year").isin(old_latest_year, new_latest_year)
        )
        affected_tickers = affected_tickers.unionByName(
            latest_year_metrics.select("ticker")
        )
    affected_tickers = materialize(affected_tickers.distinct())
    new_metrics = build_metric_panel(
        statements.join(affected_tickers, "ticker", "left_semi"),
        market_data,
        quoted_year=new_latest_year,
    )
    return diff_metrics(
        metrics.join(affected_tickers, "ticker", "left_semi"), new_metrics
    )


def diff_metrics(old_metrics: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Return the rows that differ between two sets of metrics, with their ``change_type`` and new values."""

    def pack_metrics(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*STATEMENT_KEY, struct(*ALL_METRICS).alias(struct_name))

    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        pack_metrics(old_metrics, "old")
        .join(pack_metrics(new_metrics, "new"), list(STATEMENT_KEY), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*STATEMENT_KEY, change_type.alias("change_type"), "new.*")
    )


def merge_changes(metrics: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the metrics with the changes applied. The operation is idempotent."""
    upserts = changes.filter(col("change_type") != "delete").drop("change_type")
    return metrics.join(changes, list(STATEMENT_KEY), "left_anti").unionByName(upserts)


def apply_changes(metrics_table: SnapshotTable, changes: DataFrame) -> None:
    """Overwrite only the fiscal year partitions that have changes."""
    changed_years = metrics_table.parts_of(changes)
    metrics_table.replace(
        merge_changes(metrics_table.read(changed_years), changes), changed_years
    )


def incremental_metrics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored metrics from the filing feed and return the changed rows.

    A full load runs first only if the output directory has no metrics. A rerun produces no changes.
    """
    source = Database(spark, data_dir)
    target = get_output_database(spark, output_dir)
    _, financials, market_data = source.fundamentals()
    metrics_table = target.snapshots(METRICS)
    if not metrics_table.is_stored() and metrics_table.read().isEmpty():
        metrics_table.replace(build_metric_panel(financials, market_data))
    changes = materialize(
        compute_metric_changes(
            metrics_table.read(), financials, market_data, source.read(FILING_FEED)
        )
    )
    apply_changes(metrics_table, changes)
    return changes
