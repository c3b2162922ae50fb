"""Intermediate tables stored in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from peerworth.files import ManagedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="peerworth-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, deleted when the enclosing ``scratch_scope`` exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/peerworth/{uuid.uuid4().hex}"
    scratch_dirs = _scope.get()
    if scratch_dirs is not None:
        scratch_dirs.append(ManagedDirectory(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a block or function on exit. Consume or write results before then."""
    scratch_dirs: list[ManagedDirectory] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for directory in scratch_dirs:
            directory.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    The table survives executor loss and truncates the lineage. Downstream steps benefit from
    column pruning, and joins are planned from its actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.partitionBy(list(partition_by)).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = new_scratch_folder(spark)
    with scratch_scope():
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
