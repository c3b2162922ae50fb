"""Upsert the latest valid line per key and quarantine invalid lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from peerworth.concurrency import parallel_map
from peerworth.operators.frames import broadcast_if_small, union_all
from peerworth.schemas import CSV_LINES, INPUT_TABLES, LONG, STATEMENT_KEY, TEXT, Table
from peerworth.scratch import materialize
from peerworth.sources.database import Database, get_output_database
from peerworth.sources.deliveries import (
    CSV_HEADERS,
    FILE_KEY,
    LINE_ORDER,
    Deliveries,
    get_header_lines,
    line_reject_reason,
)

QUARANTINED_LINES = CSV_LINES.extended("quarantined_lines", reason=TEXT)


class TolerantLoader:
    """Idempotent loader that accepts delivered lines in any order and with any batch boundaries.

    Stored rows record their delivery and line number, so an older line never overwrites a newer one. A line
    that arrives before its header is quarantined as malformed and retried when the header arrives.
    """

    def __init__(self, target: Database):
        lineage_columns = dict.fromkeys(LINE_ORDER, LONG)
        self.tables = {
            table: target.snapshots(table.extended(**lineage_columns))
            for table in INPUT_TABLES
        }
        self.quarantine = target.snapshots(QUARANTINED_LINES)
        self._headers = target.snapshots(CSV_HEADERS)

    def load(self, lines: DataFrame) -> dict[Table, DataFrame]:
        """Load a batch of lines and return them parsed per table, with a ``reason`` on the invalid ones.

        The quarantine is written last, so pending lines can still be retried after an interrupted run.
        """
        new_headers = materialize(get_header_lines(lines))
        header_parts = self._headers.parts_of(new_headers)
        quarantine_parts = self.quarantine.parts_of(lines)
        headers = self._headers.replace(
            self._headers.read(header_parts).unionByName(new_headers).distinct(),
            header_parts,
        )
        quarantined = self.quarantine.read(quarantine_parts)
        files_with_header = broadcast_if_small(new_headers)
        retry_lines = quarantined.join(
            files_with_header, FILE_KEY, "left_semi"
        ).withColumnRenamed("reason", "held_for")
        deliveries = Deliveries(union_all([lines, retry_lines]), headers)

        def load_table(table: Table) -> DataFrame:
            rows = materialize(_parse_with_reject_reason(table, deliveries))
            self.tables[table].upsert(rows.filter(isnull("reason")), LINE_ORDER)
            return rows

        parsed = parallel_map(lines.sparkSession, INPUT_TABLES, load_table)
        rejected = union_all(parsed.values()).filter(isnotnull("reason"))
        still_quarantined = quarantined.join(files_with_header, FILE_KEY, "left_anti")
        self.quarantine.replace(
            still_quarantined.unionByName(
                rejected.select(*quarantined.columns)
            ).distinct(),
            quarantine_parts,
        )
        return {
            table: rows.filter(isnull("held_for")) for table, rows in parsed.items()
        }

    def outcomes(self, parsed: Mapping[Table, DataFrame]) -> DataFrame:
        """Return the outcome of each parsed line: its reject reason, 'loaded' or 'superseded'."""
        outcome = coalesce("reason", "in_store", lit("superseded")).alias("outcome")
        lines = union_all(
            rows.join(
                self.tables[table]
                .read()
                .select(*LINE_ORDER, lit("loaded").alias("in_store")),
                list(LINE_ORDER),
                "left",
            )
            for table, rows in parsed.items()
        )
        return lines.select(*FILE_KEY, "line_no", *STATEMENT_KEY, outcome)


def _parse_with_reject_reason(table: Table, deliveries: Deliveries) -> DataFrame:
    """Parse the table's lines and add a reject reason. Only invalid lines keep their raw text."""
    parsed = deliveries.scan(table).withColumn("reason", line_reject_reason(table))
    return parsed.withColumn("content", when(isnotnull("reason"), col("content")))


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid CSV line per key, quarantining invalid lines instead of rejecting whole files."""
    loader = TolerantLoader(get_output_database(spark, output_dir))
    return loader.outcomes(loader.load(Database(spark, data_dir).read(CSV_LINES)))
