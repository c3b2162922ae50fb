"""Ingest a folder of three CSV files, either overwriting the input tables or appending a raw delivery."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnull,
    length,
    lit,
    when,
)

from peerworth import files
from peerworth.concurrency import parallel_map
from peerworth.functions.numeric import total
from peerworth.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    find_orphans,
)
from peerworth.operators.frames import create_empty_table, union_all
from peerworth.plans.valuation.derived_tables import refresh_analytics
from peerworth.schemas import (
    COMPANIES,
    CSV_LINES,
    DERIVED_TABLES,
    INPUT_TABLES,
    TEXT,
    Table,
)
from peerworth.scratch import materialize, scratch_scope
from peerworth.sources.database import Database, Fundamentals, get_output_database
from peerworth.sources.deliveries import Deliveries, open_folder, read_delivery

log = logging.getLogger(__name__)


def overwrite_inputs(inputs: Fundamentals, target: Database) -> DataFrame:
    """Recreate the three input tables from the given rows, and return their row and orphan counts.

    A duplicate key or a missing required value fails the load before any table is modified.
    """

    def write_table(table: Table) -> None:
        target.create(table)
        target.append(table, getattr(inputs, table.name))

    parallel_map(
        target.spark,
        INPUT_TABLES,
        lambda table: enforce_constraints(getattr(inputs, table.name), table),
    )
    parallel_map(target.spark, INPUT_TABLES, write_table)
    return count_input_rows(target)


def count_input_rows(target: Database) -> DataFrame:
    """Return the row count and orphan count of each stored input table."""

    def count_rows(table: Table) -> DataFrame:
        stored = target.read(table)
        orphan_count = (
            find_orphans(stored, target.read(COMPANIES)).agg(count("*")).scalar()
        )
        return stored.agg(count("*").alias("row_count")).select(
            lit(table.name).alias("table_name"),
            "row_count",
            orphan_count.alias("orphan_rows"),
        )

    return union_all(map(count_rows, INPUT_TABLES))


def _read_validated_rows(deliveries: Deliveries, table: Table) -> DataFrame:
    """The table's parsed rows. Raises, with an example, if its file is missing or has a bad record."""
    if deliveries.headers.filter(col("dataset") == table.name).isEmpty():
        raise ConstraintError(
            f"Cannot load {table.name}, its file is missing or has no header."
        )
    parsed = deliveries.scan(table)
    is_invalid = col("status") != "ok"
    error_message = when(
        is_invalid,
        format_string("%s record in %s: %.200s", "status", "delivery_id", "content"),
    )
    rows = materialize(parsed.select(*table.columns, error_message.alias("fault")))
    first_error = rows.select("fault").dropna().first()
    if first_error is not None:
        raise ConstraintError(f"Cannot load {table.name}, {first_error.fault}")
    return rows.drop("fault")


def load_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the company, statement and quote CSV files of a folder into typed tables, all or nothing.

    A missing file, a malformed record, an unparseable number, a missing required value or a duplicate key
    raises ``ConstraintError`` before any table is modified.
    """
    target = get_output_database(spark, output_dir)
    with scratch_scope():
        deliveries = open_folder(spark, data_dir)
        inputs = parallel_map(
            spark, INPUT_TABLES, lambda table: _read_validated_rows(deliveries, table)
        )
        return overwrite_inputs(Fundamentals(*inputs.values()), target)


def load_and_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of CSV files, refresh the analytics, and return summary statistics for each table.

    If validation fails, the error is logged, the status is 'rejected' and the database is left unchanged.
    """
    target, status = get_output_database(spark, output_dir), "loaded"
    try:
        load_csv_folder(spark, data_dir, target.location)
    except ConstraintError as error:
        log.warning("Rejected %s. %s", data_dir, error)
        status = "rejected"
    else:
        refresh_analytics(spark, target.location, target.location)

    def summarize_table(table: Table) -> DataFrame:
        rows = (
            target.read(table)
            if target.has(table)
            else create_empty_table(spark, table)
        )
        zero = lit(0)
        null_count = total(isnull(name).cast("int") for name in table.columns)
        text_length = total(
            coalesce(length(name), zero)
            for name, dtype in table.types.items()
            if dtype == TEXT
        )
        return rows.agg(
            lit(table.name).alias("table_name"),
            lit(status).alias("status"),
            count("*").alias("row_count"),
            coalesce(F.sum(null_count), zero).alias("null_cells"),
            coalesce(F.sum(text_length), zero).alias("text_length"),
        )

    return union_all(map(summarize_table, INPUT_TABLES + DERIVED_TABLES))


def register_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: int = 1,
) -> DataFrame:
    """Append a folder's CSV files to the raw lines table without validation, and return line counts per file.

    Lines already registered for this delivery are skipped, so reruns are idempotent.
    """
    target = get_output_database(spark, output_dir)
    if not files.exists(spark, target.path(CSV_LINES)):
        target.create(CSV_LINES)

    def read_registered_lines() -> DataFrame:
        return target.read(CSV_LINES).filter(col("delivery_id") == delivery_id)

    lines = read_delivery(spark, data_dir, delivery_id)
    target.append(
        CSV_LINES, lines.join(read_registered_lines(), list(CSV_LINES.key), "left_anti")
    )
    return (
        read_registered_lines()
        .groupBy("delivery_id", "dataset")
        .agg(count("*").alias("line_count"))
    )
