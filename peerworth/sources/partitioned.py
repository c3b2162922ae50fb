"""Tables partitioned by date, year or delivery, so that a job touches only the partitions it needs."""

import secrets
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from peerworth import files
from peerworth.operators.constraints import conform_to_schema
from peerworth.operators.frames import create_empty_table
from peerworth.schemas import DATE, Table


def get_partition_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a partition column. Collects only one row per partition."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append using its own staging directory.

    By default all appends to a table share one staging directory, and each commits whatever it
    finds there. Output from the completed tasks of a killed job would then be committed with its rerun.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


class PartitionedTable:
    """A plain single-writer Parquet table, partitioned by one non-null date or integer column."""

    def __init__(
        self, spark: SparkSession, path: str, table: Table, partition_column: str
    ):
        self._spark = spark
        self._path = path
        self._table = table
        self._column = partition_column

    def _folder(self, partition: date | int) -> str:
        return f"{self._path}/{self._column}={partition}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that rebalances, so a small partition gets one file and a large one spans many tasks."""
        rebalanced = conform_to_schema(df, self._table).hint("rebalance", self._column)
        return rebalanced.write.partitionBy(self._column)

    def partitions(self) -> list:
        """Return the sorted values of the existing partition directories."""
        parse = date.fromisoformat if self._table.types[self._column] == DATE else int
        prefix = f"{self._column}="
        names = files.list_directory(self._spark, self._path)
        return sorted(
            parse(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        if partitions is None:
            paths = [self._path] if files.exists(self._spark, self._path) else []
        else:
            paths = [
                self._folder(partition)
                for partition in self.partitions()
                if partition in partitions
            ]
        if not paths:
            return create_empty_table(self._spark, self._table)
        reader = self._spark.read.schema(self._table.schema).option(
            "basePath", self._path
        )
        return reader.parquet(*paths).select(*self._table.columns)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key and drop keys that are already stored. A key must always map to the same partition."""
        key_columns = list(self._table.key)
        df = conform_to_schema(df, self._table)
        deduplicated = df.dropDuplicates(key_columns)
        if not files.exists(self._spark, self._path):
            return deduplicated
        return deduplicated.join(
            self.read(get_partition_values(df, self._column)), key_columns, "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        configure_append(self._writer(df)).parquet(self._path)

    def append_unseen(self, df: DataFrame) -> None:
        """Append one row per new key. Idempotent: retrying a partial write adds only the missing rows."""
        self.append(self.unseen(df))

    def replace_partitions(self, df: DataFrame, covered: Collection = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        Partitions listed in ``covered`` are also replaced: they are truncated if ``df`` has no rows for them.
        """
        existing = set(covered).intersection(self.partitions()) if covered else set()
        if existing:
            stale_df = self.read(
                existing.difference(get_partition_values(df, self._column))
            )
            empty_df = create_empty_table(self._spark, self._table).drop(self._column)
            for partition in get_partition_values(stale_df, self._column):
                empty_df.write.mode("overwrite").parquet(self._folder(partition))
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self._path)
