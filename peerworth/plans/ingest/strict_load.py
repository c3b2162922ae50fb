"""Load each delivery in full or reject it, writing to tables partitioned by delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when

from peerworth.concurrency import parallel_map
from peerworth.functions.numeric import total
from peerworth.operators.constraints import (
    missing_required_columns,
    find_orphans,
    find_duplicate_keys,
)
from peerworth.operators.frames import broadcast_if_small, get_latest_records, union_all
from peerworth.plans.ingest.scans import open_deliveries
from peerworth.schemas import (
    COMPANIES,
    FINANCIALS,
    BOOLEAN,
    INPUT_TABLES,
    LONG,
    MARKET_DATA,
    Table,
)
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.deliveries import Deliveries
from peerworth.sources.snapshots import drop_tombstones

ERROR_COUNT_COLUMNS = (
    "missing_files",
    "bad_lines",
    "null_violations",
    "duplicate_keys",
)
ROW_COUNT_COLUMNS = {
    COMPANIES: "company_rows",
    FINANCIALS: "statement_rows",
    MARKET_DATA: "quote_rows",
}


def _count_per_delivery(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("delivery_id").agg(count("*").alias(count_column))


def _sum_per_delivery(counts: list[DataFrame]) -> DataFrame:
    """Union the count DataFrames and sum each column per delivery, defaulting missing counts to zero."""
    combined = union_all(counts)
    count_columns = [name for name in combined.columns if name != "delivery_id"]
    return combined.groupBy("delivery_id").agg(
        *(coalesce(F.sum(c), lit(0)).alias(c) for c in count_columns)
    )


class ValidatedDeliveries:
    """Deliveries that are parsed once and validated before anything is written.

    A delivery is rejected for a missing file, a bad line, a missing required value or a duplicate key.
    Orphan rows are allowed. ``verdicts`` holds each delivery's status and error counts.
    """

    def __init__(self, deliveries: Deliveries):
        spark = deliveries.lines.sparkSession
        self._scans = parallel_map(
            spark,
            INPUT_TABLES,
            lambda t: materialize(deliveries.scan(t).drop("content")),
        )
        counts = [
            deliveries.lines.select("delivery_id").distinct(),
            _count_per_delivery(deliveries.headers, "files"),
        ]
        for table, parsed in self._scans.items():
            counts.extend(_count_errors(table, parsed))
        missing_files = (len(INPUT_TABLES) - col("files")).cast("int")
        status = when(total(map(col, ERROR_COUNT_COLUMNS)) == 0, "loaded").otherwise(
            "rejected"
        )
        self.verdicts = materialize(
            _sum_per_delivery(counts)
            .withColumn("missing_files", missing_files)
            .select("delivery_id", status.alias("status"), *ERROR_COUNT_COLUMNS)
        )
        self.accepted = self.verdicts.filter(col("status") == "loaded").select(
            "delivery_id"
        )

    def accepted_rows(self, table: Table) -> DataFrame:
        """Return the table's rows from all accepted deliveries, with their ``delivery_id``."""
        rows = self._scans[table].join(
            broadcast_if_small(self.accepted), "delivery_id", "left_semi"
        )
        return rows.select(*table.columns, "delivery_id")

    def current_rows(self, table: Table) -> DataFrame:
        """Return the latest row for each of the table's keys across all accepted deliveries."""
        return get_latest_records(self.accepted_rows(table), table.key, ["delivery_id"])


def _count_errors(table: Table, parsed: DataFrame) -> list[DataFrame]:
    null_count = when(
        col("status") != "malformed", size(missing_required_columns(table))
    )
    line_errors = parsed.groupBy("delivery_id").agg(
        count_if(col("status") != "ok").alias("bad_lines"),
        F.sum(null_count).alias("null_violations"),
    )
    duplicates = find_duplicate_keys(parsed, table, ["delivery_id"])
    return [line_errors, _count_per_delivery(duplicates, "duplicate_keys")]


def store_deliveries(
    validated: ValidatedDeliveries, target: Database
) -> dict[Table, DataFrame]:
    """Overwrite each accepted delivery's partition, and return the stored rows of only those deliveries.

    Each one also gets a tombstone row, so its partition is overwritten even if its file is now empty.
    """
    accepted = broadcast_if_small(validated.accepted)
    min_id, max_id = validated.accepted.agg(
        F.min("delivery_id"), F.max("delivery_id")
    ).first()
    tombstones = validated.accepted.withColumn("removed", lit(True))

    def write_table(table: Table) -> DataFrame:
        delivery_table = table.extended(
            f"delivered_{table.name}", removed=BOOLEAN, delivery_id=LONG
        )
        destination = target.partitioned(delivery_table, "delivery_id")
        destination.replace_partitions(
            union_all([validated.accepted_rows(table), tombstones])
        )
        stored = destination.read(() if min_id is None else range(min_id, max_id + 1))
        return drop_tombstones(stored).join(accepted, "delivery_id", "left_semi")

    return parallel_map(target.spark, INPUT_TABLES, write_table)


def build_load_report(
    validation_results: DataFrame, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Join the validation results to the stored row and orphan counts of each loaded delivery."""
    join_keys = ["delivery_id", "ticker"]
    child_rows = union_all(
        stored[table].select(*join_keys) for table in (FINANCIALS, MARKET_DATA)
    )
    counts = [
        _count_per_delivery(stored[table], name)
        for table, name in ROW_COUNT_COLUMNS.items()
    ]
    counts.append(
        _count_per_delivery(
            find_orphans(child_rows, stored[COMPANIES], join_keys), "orphan_rows"
        )
    )
    loaded_counts = _sum_per_delivery(counts).withColumn("status", lit("loaded"))
    return validation_results.join(
        loaded_counts, ["delivery_id", "status"], "left"
    ).fillna(0)


def load_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV delivery into typed tables, all or nothing, and report the counts."""
    validated = ValidatedDeliveries(open_deliveries(spark, data_dir))
    stored = store_deliveries(validated, get_output_database(spark, output_dir))
    return build_load_report(validated.verdicts, stored)
