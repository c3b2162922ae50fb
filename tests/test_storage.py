"""Tests for the shared scratch folder and snapshot tables."""

from types import SimpleNamespace

import pytest

from peerworth.files import ManagedDirectory
from peerworth.jobs import refresh_analytics
from peerworth.schemas import LONG, Table
from peerworth.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from peerworth.sources.database import Database

NUMBERS_TABLE = Table("numbers", {"id": LONG}, key=("id",))


def test_scratch_tables_are_deleted_from_shared_folder_on_scope_exit(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            SHARED_FOLDER_SETTING: str(tmp_path),
        }
    )
    outer_df = materialize(spark.range(3, numPartitions=1))
    with scratch_scope():
        materialize(spark.range(5, numPartitions=1))
        assert len(list(tmp_path.rglob("part-*"))) == 2
    assert len(list(tmp_path.rglob("part-*"))) == 1 and outer_df.count() == 3


def test_refresh_cleans_up_shared_folder(spark, small_dir, tmp_path, configure):
    shared_dir = tmp_path / "shared"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            SHARED_FOLDER_SETTING: str(shared_dir),
        }
    )
    report_df = refresh_analytics(spark, small_dir, str(tmp_path / "out"))
    assert (
        shared_dir.exists()
        and not list(shared_dir.rglob("part-*"))
        and report_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077"])
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_partially_written_snapshot_is_ignored(spark, tmp_path):
    table = Database(spark, tmp_path).snapshots(NUMBERS_TABLE)
    table.replace(spark.range(3))
    (tmp_path / "numbers.snapshots" / "2").mkdir()
    # Simulate a truncated file that an interrupted write might leave behind.
    (tmp_path / "numbers.snapshots" / "2" / "part-0.parquet").write_text("cut off")
    assert table.read().count() == 3
    table.replace(table.read().union(spark.range(3, 5)))
    assert table.read().count() == 5


def test_cleanup_removes_only_outdated_snapshots_from_current_run(spark, tmp_path):
    Database(spark, tmp_path).snapshots(NUMBERS_TABLE).replace(spark.range(1))
    table = Database(spark, tmp_path).snapshots(NUMBERS_TABLE)
    for row_count in range(4):
        table.replace(spark.range(row_count))
    assert sorted(path.name for path in (tmp_path / "numbers.snapshots").iterdir()) == [
        "1",
        "4",
        "5",
    ]


@pytest.mark.parametrize("partitioned", [False, True])
def test_append_does_not_commit_orphaned_files_from_killed_job(
    spark, tmp_path, partitioned
):
    database = Database(spark, tmp_path)
    table = NUMBERS_TABLE.extended(part=LONG)
    df = spark.range(3).selectExpr("id", "1L AS part")
    # Simulate the output of a task that finished just before its job was killed.
    orphaned_path = f"{database.path(table)}/_temporary/0/task_1_0001_m_000000"
    df.write.partitionBy(["part"] if partitioned else []).parquet(orphaned_path)
    if partitioned:
        database.partitioned(table, "part").append_unseen(df)
    else:
        database.append(table, df)
    assert database.read(table).count() == 3


def test_upsert_rewrites_only_affected_partitions_and_retains_referenced_ones(
    spark, tmp_path
):
    table = Database(spark, tmp_path).snapshots(
        Table("numbers", {"id": LONG, "n": LONG}, key=("id",), part_by="id")
    )
    table.replace(spark.range(3).selectExpr("id", "0 AS n"))
    for version in (1, 2, 3):
        table.upsert(spark.range(1).selectExpr("id", f"{version} AS n"), ["n"])
    assert sorted(table.read().collect()) == [(0, 3), (1, 0), (2, 0)]
    partition_dirs = sorted(
        f"{path.parent.name}/{path.name}" for path in tmp_path.glob("*/*/part=*")
    )
    assert partition_dirs == ["1/part=1", "1/part=2", "3/part=0", "4/part=0"]
    with pytest.raises(ValueError, match="outside the parts"):
        table.replace(spark.range(2), parts=[0])
