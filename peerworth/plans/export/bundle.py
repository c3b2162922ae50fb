"""Export the five report tables as a JSON bundle for consumers outside Spark."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_json,
    isnull,
    length,
    lit,
    map_values,
    size,
    when,
)

from peerworth.concurrency import parallel_map
from peerworth.operators.frames import to_long, union_all, nullify_non_finite
from peerworth.plans.valuation.derived_tables import rebuild_derived_tables
from peerworth.schemas import (
    AMOUNT_COLUMNS,
    COMPANIES,
    DERIVED_TABLES,
    EXPORTED_TABLES,
    FINANCIALS,
    STATEMENT_KEY,
    TEXT,
    Table,
)
from peerworth.scratch import new_scratch_folder, scratch_scope
from peerworth.sources.database import Database, read_fundamentals
from peerworth.sources.json_files import read_json, read_json_records, write_json

log = logging.getLogger(__name__)


class ExportBundle(NamedTuple):
    """The tables that the reports read. Quotes are not included."""

    companies: DataFrame
    financials: DataFrame
    metrics: DataFrame
    sector_benchmarks: DataFrame
    comparative_valuation: DataFrame

    @property
    def panel(self) -> DataFrame:
        """The statements joined to their metrics, with non-finite amounts set to null."""
        return nullify_non_finite(self.financials, AMOUNT_COLUMNS).join(
            self.metrics, list(STATEMENT_KEY)
        )


def read_stored_bundle(
    source: Database, derived_db: Database | None = None
) -> ExportBundle:
    """Read the five stored tables, taking the derived tables from ``derived_db`` if it is given."""
    return ExportBundle(
        source.read(COMPANIES),
        source.read(FINANCIALS),
        *map((derived_db or source).read, DERIVED_TABLES)
    )


def write_bundle(bundle: ExportBundle, folder: str) -> dict[str, int]:
    """Overwrite the five JSON datasets and return their record counts. Yearly tables are sorted by key."""

    def export_table(table: Table) -> int:
        sort_columns = table.key if table.key == STATEMENT_KEY else ()
        count = write_json(getattr(bundle, table.name), folder, table, sort_columns)
        log.info("Exported %d records of %s to %s", count, table.name, folder)
        return count

    counts = parallel_map(bundle.companies.sparkSession, EXPORTED_TABLES, export_table)
    return {table.name: count for table, count in counts.items()}


def read_exported_bundle(spark: SparkSession, folder: str) -> ExportBundle:
    """Read the five exported JSON datasets as typed tables."""
    return ExportBundle(*(read_json(spark, folder, table) for table in EXPORTED_TABLES))


def describe_records(table: Table, records: DataFrame) -> DataFrame:
    """Return each raw JSON record with its key, field count and number of explicit nulls."""
    fields = col("fields")
    return records.withColumn(
        "fields", from_json("record", "map<string, string>")
    ).select(
        lit(table.name).alias("dataset"),
        fields[table.key[0]].alias("record_key"),
        fields["fiscal_year"].cast("int").alias("fiscal_year"),
        size(fields).alias("field_count"),
        size(F.filter(map_values(fields), isnull)).alias("null_fields"),
        "record",
    )


def profile_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, plus min/max if numeric or total length if text."""
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("double")
    is_text = {name: dtype == TEXT for name, dtype in table.types.items()}
    unpivot_columns = {
        name: (
            {"text": name, "number": null_number}
            if is_text[name]
            else {"text": null_text, "number": col(name).cast("double")}
        )
        for name in table.columns
    }
    # Add a zero-weight placeholder row so that every column is profiled even when the table is empty.
    placeholder = rows.sparkSession.range(1).select(lit(0).alias("weight"))
    weighted = union_all([rows.withColumn("weight", lit(1)), placeholder])
    value_counts = (
        to_long(weighted, ["weight"], "column_name", unpivot_columns)
        .groupBy("column_name", "text", "number")
        .agg(F.sum("weight").alias("weight"))
    )
    is_null = isnull("text") & isnull("number")
    in_text_column = col("column_name").isin(
        [name for name in is_text if is_text[name]]
    )
    text_length = when(in_text_column, coalesce(length("text"), lit(0)))
    return value_counts.groupBy(lit(table.name).alias("dataset"), "column_name").agg(
        F.sum("weight").alias("row_count"),
        F.sum(when(is_null, col("weight"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.sum(text_length * col("weight")).alias("text_length"),
    )


def _rebuild_and_export(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Rebuild the derived tables from the current inputs, export the bundle and return its folder."""
    inputs = read_fundamentals(spark, data_dir)
    folder = output_dir or new_scratch_folder(spark)
    with scratch_scope():
        derived = rebuild_derived_tables(
            inputs, Database(spark, new_scratch_folder(spark)).replace
        )
        write_bundle(
            ExportBundle(inputs.companies, inputs.financials, *derived.values()), folder
        )
    return folder


def export_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five report tables as JSON with explicit nulls, and return the written records."""
    folder = _rebuild_and_export(spark, data_dir, output_dir)
    return union_all(
        describe_records(table, read_json_records(spark, folder, table))
        for table in EXPORTED_TABLES
    )


def export_stored(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five stored report tables without recomputing them, and return their record counts."""
    counts = write_bundle(
        read_stored_bundle(Database(spark, data_dir)),
        output_dir or new_scratch_folder(spark),
    )
    datasets = {
        name: {"record_count": lit(count).cast("long")}
        for name, count in counts.items()
    }
    return to_long(spark.range(1), [], "dataset", datasets)


def bundle_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the report tables, read them back with their schemas and profile every column."""
    bundle = read_exported_bundle(
        spark, _rebuild_and_export(spark, data_dir, output_dir)
    )
    return union_all(map(profile_columns, EXPORTED_TABLES, bundle))
