"""Compute and store the metrics, sector benchmark and valuation tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    size,
)

from peerworth.concurrency import parallel_map
from peerworth.functions.metrics import earnings_per_share, enterprise_value
from peerworth.functions.numeric import total
from peerworth.operators.frames import union_all
from peerworth.operators.panel import PANEL_COLUMNS, build_metric_panel
from peerworth.operators.peers import (
    benchmarks,
    materialize_peer_metrics,
    build_peer_set,
    score_peers,
)
from peerworth.schemas import (
    COMPARATIVE_VALUATION,
    DERIVED_TABLES,
    METRICS,
    MULTIPLES,
    SECTOR_BENCHMARKS,
    Table,
)
from peerworth.scratch import materialize, scratch_scope
from peerworth.sources.database import (
    Fundamentals,
    get_output_database,
    read_fundamentals,
)

_DISTINCT_COUNT_COLUMNS = {
    "tickers": "ticker",
    "fiscal_years": "fiscal_year",
    "sectors": "sector",
}


@scratch_scope()
def rebuild_derived_tables(
    inputs: Fundamentals, replace: Callable[[Table, DataFrame], DataFrame]
) -> dict[Table, DataFrame]:
    """Write the three derived tables using ``replace``, and return DataFrames that read the stored data.

    All three are built from the input files listed when ``inputs`` was opened, and none depends on
    its own previous contents, so the rebuild is idempotent and an interrupted run can be retried.
    """
    builders = {
        METRICS: lambda: build_metric_panel(inputs.financials, inputs.market_data),
        COMPARATIVE_VALUATION: lambda: score_peers(
            build_peer_set(*inputs), keep=PANEL_COLUMNS
        ),
    }
    stored = parallel_map(
        inputs.companies.sparkSession,
        builders,
        lambda table: replace(table, builders[table]()),
    )
    stored[SECTOR_BENCHMARKS] = replace(
        SECTOR_BENCHMARKS, benchmarks(stored[COMPARATIVE_VALUATION])
    )
    return {table: stored[table] for table in DERIVED_TABLES}


def describe_table(table: Table, df: DataFrame) -> DataFrame:
    """Return a one-row summary of a table's row count, distinct key counts and null count."""
    nulls_per_row = total(isnull(name).cast("int") for name in table.columns)

    def distinct_count(name: str) -> Column:
        if name not in table.types:
            return lit(None)
        # fiscal_year has low cardinality, and collect_set avoids the row expansion of another count_distinct.
        return (
            size(collect_set(name)) if name == "fiscal_year" else count_distinct(name)
        )

    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        *(
            distinct_count(name).cast("long").alias(label)
            for label, name in _DISTINCT_COUNT_COLUMNS.items()
        ),
        coalesce(F.sum(nulls_per_row), lit(0)).alias("null_cells"),
    )


def compute_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store twelve metrics for every annual statement, and return them with the statement columns."""
    inputs = read_fundamentals(spark, data_dir)
    panel = materialize(build_metric_panel(inputs.financials, inputs.market_data))
    get_output_database(spark, output_dir).replace(METRICS, panel)
    return panel


def peer_benchmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each sector's mean and median of eleven metrics in the latest fiscal year."""
    peers = materialize_peer_metrics(*read_fundamentals(spark, data_dir))
    return get_output_database(spark, output_dir).replace(
        SECTOR_BENCHMARKS, benchmarks(peers)
    )


def comparative_valuation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every company's nine within-sector percentiles and its composite score of quality and value."""
    valuation = score_peers(
        build_peer_set(*read_fundamentals(spark, data_dir)), keep=PANEL_COLUMNS
    )
    return get_output_database(spark, output_dir).replace(
        COMPARATIVE_VALUATION, valuation
    )


def refresh_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all three derived tables and return summary statistics for each.

    ``output_dir`` may be the same as ``data_dir``: the input tables are never modified.
    """
    target = get_output_database(spark, output_dir)
    stored = rebuild_derived_tables(read_fundamentals(spark, data_dir), target.replace)
    return union_all(describe_table(table, df) for table, df in stored.items())


def valuation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's quote and multiples with the intermediate EPS, enterprise value and free cash flow."""
    return build_peer_set(*read_fundamentals(spark, data_dir)).select(
        "ticker",
        "fiscal_year",
        "price",
        earnings_per_share().alias("eps"),
        "market_cap",
        enterprise_value().alias("enterprise_value"),
        "fcf",
        *MULTIPLES,
    )
