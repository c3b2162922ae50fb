"""End-to-end pipeline from CSV deliveries to the leaderboard, run in resumable stages."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from peerworth.concurrency import parallel_map
from peerworth.plans.export.bundle import (
    read_exported_bundle,
    read_stored_bundle,
    write_bundle,
)
from peerworth.plans.ingest.csv_folder import count_input_rows
from peerworth.plans.ingest.strict_load import ValidatedDeliveries
from peerworth.plans.reports.leaderboards import (
    HEADLINE_COLUMNS,
    build_leaderboard,
    with_company_names,
)
from peerworth.plans.valuation.derived_tables import rebuild_derived_tables
from peerworth.schemas import CSV_LINES, INPUT_TABLES, INT, TEXT, Table
from peerworth.scratch import scratch_scope
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.deliveries import Deliveries

log = logging.getLogger(__name__)

RUN_PROGRESS = Table("run_progress", {"input_fingerprint": TEXT, "stages_done": INT})


@scratch_scope()
def load_stage(lines: DataFrame, database: Database) -> None:
    """Validate the deliveries and overwrite the three input tables with the latest accepted row per key."""
    validated = ValidatedDeliveries(Deliveries(lines))
    parallel_map(
        database.spark,
        INPUT_TABLES,
        lambda table: database.replace(table, validated.current_rows(table)),
    )


def analytics_stage(database: Database) -> None:
    """Rebuild the three derived tables from the stored inputs."""
    rebuild_derived_tables(database.fundamentals(), database.replace)


def export_stage(database: Database) -> None:
    """Overwrite the JSON export with the stored tables."""
    write_bundle(read_stored_bundle(database), f"{database.location}/export")


def read_exported_leaderboard(database: Database) -> DataFrame:
    """Build the leaderboard from the exported JSON bundle."""
    bundle = read_exported_bundle(database.spark, f"{database.location}/export")
    leaderboard = build_leaderboard(
        with_company_names(bundle.comparative_valuation, bundle.companies)
    )
    return leaderboard.select("position", *HEADLINE_COLUMNS)


def run_stages(lines: DataFrame, database: Database) -> None:
    """Run the stages not yet completed for this input, restarting from the first if the input has changed."""
    stages = {
        "load": partial(load_stage, lines),
        "analytics": analytics_stage,
        "export": export_stage,
    }
    progress = database.snapshots(RUN_PROGRESS)
    fingerprint = _compute_fingerprint(lines)

    def save_progress(stages_done: int) -> None:
        state = {"input_fingerprint": lit(fingerprint), "stages_done": lit(stages_done)}
        progress.replace(database.spark.range(1, numPartitions=1).withColumns(state))

    completed_stages = 0
    previous_run = progress.read().first()
    if previous_run is not None and previous_run.input_fingerprint == fingerprint:
        completed_stages = previous_run.stages_done
    elif previous_run is not None:
        save_progress(0)
    for stage_number, (name, stage) in enumerate(stages.items(), start=1):
        if stage_number > completed_stages:
            log.info("Running stage %s in %s", name, database.location)
            stage(database)
            save_progress(stage_number)


def _compute_fingerprint(lines: DataFrame) -> str:
    """Return a digest of the lines that is independent of row order and physical file layout."""
    count, digest = lines.agg(
        F.count("*"), bit_xor(xxhash64(*CSV_LINES.columns))
    ).first()
    return f"{count}:{digest}"


def load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three analytics input tables with the latest row per key from the valid CSV deliveries."""
    database = get_output_database(spark, output_dir)
    load_stage(Database(spark, data_dir).read(CSV_LINES), database)
    return count_input_rows(database)


def full_run_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load, analytics and export stages on raw CSV deliveries, resuming an interrupted run."""
    database = get_output_database(spark, output_dir)
    run_stages(Database(spark, data_dir).read(CSV_LINES), database)
    return read_exported_leaderboard(database)
