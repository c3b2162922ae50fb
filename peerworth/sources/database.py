"""A database is a directory of Parquet tables.

A table starts as a plain file or directory, ``<table>.parquet``. Its first in-place update permanently migrates
it to ``<table>.snapshots``. All later reads and writes use that layout, so there is always one current version.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from peerworth import files
from peerworth.operators.constraints import conform_to_schema
from peerworth.operators.frames import create_empty_table
from peerworth.schemas import INPUT_TABLES, Table
from peerworth.scratch import new_scratch_folder
from peerworth.sources.partitioned import PartitionedTable, configure_append
from peerworth.sources.snapshots import (
    Snapshot,
    SnapshotTable,
    get_current_snapshot,
    drop_tombstones,
)


class Fundamentals(NamedTuple):
    """The three inputs of every valuation. Accepts any DataFrames with the declared columns."""

    companies: DataFrame
    financials: DataFrame
    market_data: DataFrame


class Database:
    """The tables in one directory, always read and written with their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's path in the plain Parquet layout."""
        return f"{self.location}/{table.name}.parquet"

    def _snapshot_path(self, name: str) -> str:
        return f"{self.location}/{name}.snapshots"

    def _snapshot(self, name: str) -> Snapshot | None:
        return get_current_snapshot(self.spark, self._snapshot_path(name))

    def _read_snapshot(self, name: str) -> DataFrame | None:
        snapshot = self._snapshot(name)
        return snapshot and drop_tombstones(
            snapshot.read(self.spark, self._snapshot_path(name))
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in either layout."""
        return (
            files.exists(self.spark, self.path(table))
            or self._snapshot(table.name) is not None
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows from either layout."""
        snapshot_df = self._read_snapshot(table.name)
        return (
            self._read_plain(table)
            if snapshot_df is None
            else conform_to_schema(snapshot_df, table)
        )

    def _read_plain(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def fundamentals(self) -> Fundamentals:
        """Read the three input tables."""
        return Fundamentals(*map(self.read, INPUT_TABLES))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a plain Parquet table as a stream that processes each new file once."""
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a directory, whereas a glob pattern can also match a single file.
        escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        return reader.parquet(f"{escaped_location}/{{{table.name}.parquet}}")

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema, replacing any existing data."""
        self.replace(table, create_empty_table(self.spark, table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        df = conform_to_schema(df, table)
        if self._snapshot(table.name) is None:
            configure_append(df.write).parquet(self.path(table))
        else:
            snapshot_table = self.snapshots(table)
            partitions = snapshot_table.parts_of(df)
            snapshot_table.replace(
                snapshot_table.read(partitions).union(df), partitions
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return a DataFrame that reads the stored data."""
        if self._snapshot(table.name) is not None:
            return self.snapshots(table).replace(df)
        conform_to_schema(df, table).write.mode("overwrite").parquet(self.path(table))
        return self._read_plain(table)

    def partitioned(self, table: Table, partition_column: str) -> PartitionedTable:
        """Open a plain Parquet table for partition-level operations."""
        return PartitionedTable(self.spark, self.path(table), table, partition_column)

    def snapshots(
        self, table: Table, initial_df: DataFrame | None = None
    ) -> SnapshotTable:
        """Open a table for in-place updates, initialized from ``initial_df`` or else the plain Parquet table."""
        if initial_df is None and files.exists(self.spark, self.path(table)):
            initial_df = self._read_plain(table)
        return SnapshotTable(
            self.spark, self._snapshot_path(table.name), table, initial_df
        )

    def register_views(self) -> None:
        """Register each table that has data files as a temporary view of the same name, for ``spark.sql``."""
        for name in {
            entry.partition(".")[0]
            for entry in files.list_directory(self.spark, self.location)
        }:
            df, parquet_path = (
                self._read_snapshot(name),
                f"{self.location}/{name}.parquet",
            )
            if df is None and any(
                child[0] not in "_."
                for child in files.list_directory(self.spark, parquet_path)
            ):
                df = drop_tombstones(self.spark.read.parquet(parquet_path))
            if df is not None:
                df.createOrReplaceTempView(f"`{name}`")


def read_fundamentals(spark: SparkSession, data_dir: str) -> Fundamentals:
    """Read the companies, statements and quotes stored in a directory."""
    return Database(spark, data_dir).fundamentals()


def get_output_database(spark: SparkSession, output_dir: str | None) -> Database:
    """Return a job's output database, located at ``output_dir`` or else in a new scratch directory."""
    return Database(spark, output_dir or new_scratch_folder(spark))
