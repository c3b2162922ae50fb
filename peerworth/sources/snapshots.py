"""Copy-on-write tables that can be updated from their own contents, or while others read them.

Parquet files are immutable, and overwriting a table loses data if the job fails midway. So a table is
bucketed into *parts* by its ``part_by`` column, and an update writes only the affected parts to a new
version directory. A small manifest, written last, commits the update and maps each part to its version.
"""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from peerworth import files
from peerworth.functions.draws import hash_bucket
from peerworth.operators.constraints import conform_to_schema
from peerworth.operators.frames import get_latest_records, create_empty_table, upsert
from peerworth.schemas import TEXT, Table
from peerworth.scratch import scratch_scope

PARTS_SETTING = "spark.peerworth.tableParts"
DEFAULT_PARTS = 16
_MANIFEST = "_manifest.json"

# Part IDs; None selects the whole table.
Parts = Collection[int] | None


class Snapshot(NamedTuple):
    """A table version: its schema and each part's version directory number (None if the part is empty)."""

    schema: str
    folders: list[int | None]

    def paths(self, parts: Parts = None) -> set[str]:
        """Return the paths of the given parts, relative to the table root."""
        selected = range(len(self.folders)) if parts is None else parts
        return {
            f"{self.folders[part]}/part={part}"
            for part in selected
            if self.folders[part] is not None
        }

    def read(self, spark: SparkSession, path: str, parts: Parts = None) -> DataFrame:
        """Read the given parts without listing the files of the others."""
        paths = [
            f"{path}/{relative_path}" for relative_path in sorted(self.paths(parts))
        ]
        if not paths:
            return (
                spark.range(1)
                .select(lit(None).cast(f"struct<{self.schema}>").alias("r"))
                .select("r.*")
                .limit(0)
            )
        return spark.read.schema(self.schema).parquet(*paths)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name) for name in files.list_directory(spark, path) if name.isdigit()
    )


def get_current_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the table's latest committed snapshot, or None if it has none."""
    manifests = (
        f"{path}/{version}/{_MANIFEST}" for version in reversed(_numbers(spark, path))
    )
    latest_manifest = next(
        (manifest for manifest in manifests if files.exists(spark, manifest)), None
    )
    return latest_manifest and Snapshot(
        **json.loads(files.read_text(spark, latest_manifest))
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstone rows and drop the ``removed`` column that flags them, if present."""
    return (
        df.filter("removed IS NOT TRUE").drop("removed")
        if "removed" in df.columns
        else df
    )


class SnapshotTable:
    """A versioned single-writer table. Until its first update it holds the ``initial_df`` rows, or is empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        initial_df: DataFrame | None = None,
    ):
        self._spark = spark
        self._path = path
        self._table = table
        self._schema = table.schema.toDDL()
        self._initial = initial_df
        self._written: dict[int, tuple[files.ManagedDirectory, set[str]]] = {}

    def _current(self) -> Snapshot | None:
        return get_current_snapshot(self._spark, self._path)

    def _part(self, num_parts: int) -> Column:
        """Compute the part ID: a hash for strings, modulo for numbers so that adjacent years are spread out."""
        column = self._table.part_by
        if column is None:
            return lit(0)
        return (
            hash_bucket(num_parts, column)
            if self._table.types[column] == TEXT
            else pmod(column, lit(num_parts))
        )

    def is_stored(self) -> bool:
        """Return whether a committed snapshot exists and the latest one has exactly this table's schema."""
        current = self._current()
        return current is not None and current.schema == self._schema

    def parts_of(self, df: DataFrame) -> Parts:
        """Return the parts that the rows belong to, or None for a first update, which must write the whole table."""
        if not self.is_stored():
            return None
        return [
            row[0]
            for row in df.select(self._part(len(self._current().folders)))
            .distinct()
            .collect()
        ]

    def read(self, parts: Parts = None) -> DataFrame:
        """Read the current contents of the given parts, including tombstones."""
        current = self._current()
        if current is not None:
            df = current.read(self._spark, self._path, parts)
            return (
                df
                if current.schema == self._schema
                else conform_to_schema(drop_tombstones(df), self._table)
            )
        return (
            create_empty_table(self._spark, self._table)
            if self._initial is None
            else conform_to_schema(self._initial, self._table)
        )

    def replace(self, df: DataFrame, parts: Parts = None) -> DataFrame:
        """Atomically replace the given parts with ``df`` and return a scan of the whole table."""
        previous = self._current()
        if parts is None:
            part_versions = [None] * int(
                self._spark.conf.get(PARTS_SETTING, str(DEFAULT_PARTS))
            )
        elif parts:
            part_versions = [
                None if part in parts else part_version
                for part, part_version in enumerate(previous.folders)
            ]
        else:
            return self.read()

        version = max(_numbers(self._spark, self._path), default=0) + 1
        version_dir = files.ManagedDirectory(self._spark, f"{self._path}/{version}")
        bucketed = conform_to_schema(df, self._table).withColumn(
            "part", self._part(len(part_versions))
        )
        rebalanced = (
            bucketed.hint("rebalance", "part") if self._table.part_by else bucketed
        )
        rebalanced.write.partitionBy("part").parquet(version_dir.path)
        part_dirs = {
            name
            for name in files.list_directory(self._spark, version_dir.path)
            if name.startswith("part=")
        }
        for part in (int(name.removeprefix("part=")) for name in part_dirs):
            if part_versions[part] is not None:
                raise ValueError(
                    f"Rows for {self._table.name} fall outside the parts that they are to replace."
                )
            part_versions[part] = version
        snapshot = Snapshot(self._schema, part_versions)
        files.write_text_atomic(
            self._spark,
            f"{version_dir.path}/{_MANIFEST}",
            json.dumps(snapshot._asdict()),
        )

        self._written[version] = version_dir, part_dirs
        self._remove_outdated(
            snapshot.paths() | (previous or snapshot).paths(), version
        )
        return snapshot.read(self._spark, self._path)

    def _remove_outdated(self, referenced_paths: set[str], latest_version: int) -> None:
        """Delete unreferenced parts written by this instance. The previous snapshot is kept for active readers."""
        for version, (version_dir, part_dirs) in list(self._written.items()):
            if unreferenced := {
                name
                for name in part_dirs
                if f"{version}/{name}" not in referenced_paths
            }:
                version_dir.remove_children(unreferenced)
                part_dirs -= unreferenced
            if not part_dirs and version != latest_version:
                self._written.pop(version)[0].remove()

    @scratch_scope()
    def upsert(self, changes: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Upsert ``changes``, keeping the stored or incoming row with the greatest ``order_by`` values per key."""
        changes = conform_to_schema(changes, self._table)
        if self._initial is None and self._current() is None:
            return self.replace(get_latest_records(changes, self._table.key, order_by))
        parts = self.parts_of(changes)
        return self.replace(
            upsert(self.read(parts), changes, self._table.key, order_by), parts
        )
