"""Inspect delivered files without loading them: parsed rows, constraint violations and pending changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    nanvl,
    struct,
    when,
)

from peerworth.operators.constraints import (
    missing_required_columns,
    find_duplicate_keys,
)
from peerworth.operators.frames import get_latest_records, union_all
from peerworth.schemas import (
    AMOUNT_COLUMNS,
    COMPANIES,
    CSV_LINES,
    FINANCIALS,
    INPUT_TABLES,
    MARKET_DATA,
    STATEMENT_KEY,
    Table,
)
from peerworth.sources.database import Database
from peerworth.sources.deliveries import (
    FILE_KEY,
    LINE_ORDER,
    Deliveries,
    line_reject_reason,
)


def open_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Open the deliveries stored in the raw lines table under ``data_dir``."""
    return Deliveries(Database(spark, data_dir).read(CSV_LINES))


def repeated_in_file(table: Table, parsed: DataFrame) -> DataFrame:
    """Return the keys that are duplicated within a single delivered file."""
    return find_duplicate_keys(
        parsed, table, FILE_KEY, F.min("line_no").alias("first_line")
    )


def find_null_violations(table: Table, parsed: DataFrame) -> DataFrame:
    """Return one row per null required column in each well-formed line."""
    column_name = explode(missing_required_columns(table)).alias("column_name")
    well_formed = parsed.filter(col("status") != "malformed")
    return well_formed.select(*FILE_KEY, "line_no", column_name, "content")


def reconcile(parsed: DataFrame, financials: DataFrame) -> DataFrame:
    """Compare the latest valid delivered version of each statement with the stored version."""
    valid_rows = parsed.filter(line_reject_reason(FINANCIALS).isNull()).select(
        *FINANCIALS.columns, *LINE_ORDER
    )
    stored = financials.select(*STATEMENT_KEY, struct(*AMOUNT_COLUMNS).alias("stored"))
    diff_exprs = [
        when(~col(name).eqNullSafe(nanvl(f"stored.{name}", lit(None))), name)
        for name in AMOUNT_COLUMNS
    ]
    changed_columns = col("changed_columns")
    outcome = (
        when(changed_columns.isNull(), "new")
        .when(changed_columns == "", "same")
        .otherwise("different")
    )
    return (
        get_latest_records(valid_rows, STATEMENT_KEY, LINE_ORDER)
        .join(stored, list(STATEMENT_KEY), "left")
        .withColumn(
            "changed_columns", when(isnotnull("stored"), concat_ws(",", *diff_exprs))
        )
        .select(
            *STATEMENT_KEY, "delivery_id", outcome.alias("outcome"), changed_columns
        )
    )


def _read_parsed_rows(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return (
        open_deliveries(spark, data_dir)
        .scan(table)
        .select(*LINE_ORDER, "status", *table.columns)
    )


def csv_scan_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered company files by header name, using the default currency where it is missing."""
    return _read_parsed_rows(spark, data_dir, COMPANIES)


def csv_scan_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered statement files into typed columns, flagging lines that fail to parse."""
    return _read_parsed_rows(spark, data_dir, FINANCIALS)


def csv_scan_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered quote files into typed columns, flagging lines that fail to parse."""
    return _read_parsed_rows(spark, data_dir, MARKET_DATA)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate primary keys in each delivered file."""
    deliveries = open_deliveries(spark, data_dir)
    duplicates = union_all(
        repeated_in_file(table, deliveries.scan(table)) for table in INPUT_TABLES
    )
    return duplicates.select(
        *FILE_KEY, *STATEMENT_KEY, "row_count", "first_line", "conflicting"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required values that are missing from delivered files."""
    deliveries = open_deliveries(spark, data_dir)
    return union_all(
        find_null_violations(table, deliveries.scan(table)) for table in INPUT_TABLES
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered statements with the stored ones to preview what a load would insert or update."""
    parsed = open_deliveries(spark, data_dir).scan(FINANCIALS)
    return reconcile(parsed, Database(spark, data_dir).read(FINANCIALS))
