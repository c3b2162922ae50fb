"""Export the three input tables as CSV files in the layout that the loader expects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from peerworth.concurrency import parallel_map
from peerworth.schemas import INPUT_TABLES
from peerworth.scratch import new_scratch_folder
from peerworth.sources.csv_files import write_csv
from peerworth.sources.database import Fundamentals, read_fundamentals
from peerworth.sources.deliveries import open_folder


def write_input_files(inputs: Fundamentals, folder: str) -> None:
    """Overwrite the three CSV datasets in a folder."""
    spark = inputs.companies.sparkSession
    parallel_map(
        spark,
        INPUT_TABLES,
        lambda table: write_csv(getattr(inputs, table.name), folder, table),
    )


def read_input_files(spark: SparkSession, folder: str) -> Fundamentals:
    """Read the three exported CSV datasets as typed tables, preserving infinite values."""
    exported = open_folder(spark, folder)
    return Fundamentals(
        *(
            exported.scan(table, allow_infinity=True).select(*table.columns)
            for table in INPUT_TABLES
        )
    )


def join_inputs(
    companies: DataFrame, financials: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Full outer join the inputs on ticker: one row per statement, plus one per ticker without statements."""
    # An empty ticker is read back from CSV as null, so fill it to make the join key match.
    companies, financials, market_data = (
        df.fillna({"ticker": ""}) for df in (companies, financials, market_data)
    )
    joined = companies.join(market_data, "ticker", "full").join(
        financials, "ticker", "full"
    )
    value_columns = [
        name for table in INPUT_TABLES for name in table.columns if name != "ticker"
    ]
    return joined.select(nullif("ticker", lit("")).alias("ticker"), *value_columns)


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three input tables as CSV with headers, then read them back and return the joined rows."""
    folder = output_dir or new_scratch_folder(spark)
    write_input_files(read_fundamentals(spark, data_dir), folder)
    return join_inputs(*read_input_files(spark, folder))
