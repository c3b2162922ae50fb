"""Run a streaming query through a ``foreachBatch`` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerworth.scratch import materialize_and_clean_up, scratch_scope
from peerworth.sources.database import Database


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Without an ``interval`` the query processes the available files and terminates. With one, such as
    "5 minutes", it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    target: Database,
    checkpoint_name: str,
    trigger_config: TriggerConfig,
    condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Pass each micro-batch to ``batch_handler``, resuming from ``checkpoint_name`` in the target.

    The batch is first reduced by ``condense`` and materialized, so the handler can read it several times and
    Spark knows its size. Any files it leaves in the shared scratch directory are deleted when it completes.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            batch_handler(
                materialize_and_clean_up(target.spark, lambda: condense(batch))
            )

    trigger = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", f"{target.location}/checkpoints/{checkpoint_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
