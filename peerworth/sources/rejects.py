"""Quarantine tables for the invalid messages of a feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from peerworth.functions.times import utc_date
from peerworth.operators.feeds import Rules, filter_invalid
from peerworth.schemas import DATE, TEXT, Table
from peerworth.sources.database import Database


class RejectsTable:
    """The ``rejected_<feed>`` table: invalid messages, deduplicated and unchanged, each with its ``reason``."""

    def __init__(self, target: Database, feed: Table, rules: Rules):
        table = feed.extended(f"rejected_{feed.name}", reason=TEXT, received_month=DATE)
        self._stored = target.partitioned(table, "received_month")
        self._rules = rules

    def set_aside(self, messages: DataFrame) -> None:
        """Quarantine the messages that fail a validation rule, skipping those already stored."""
        month = trunc(utc_date("received_at"), "month")
        self._stored.append_unseen(
            filter_invalid(messages, self._rules).withColumn("received_month", month)
        )

    def read(self) -> DataFrame:
        """Return all messages rejected so far."""
        return self._stored.read().drop("received_month")
