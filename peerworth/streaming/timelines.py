"""A time-ordered quote log per ticker, for results that compare each quote with the previous one.

Counted quotes are at most a day late, so older dates are normally *settled* (no longer changing). Each
ticker's last quote before that cutoff is kept as state, and a batch reads only that state and the few
dates since. Its cost therefore does not grow with the history. A batch with data before the cutoff, such
as a backfill, still gives exact results by reprocessing the whole log.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from peerworth.operators.feeds import MAX_DELAY_HOURS
from peerworth.operators.frames import get_latest_records, union_all
from peerworth.schemas import DATE, Table
from peerworth.scratch import materialize
from peerworth.sources.database import Database


class TickerEventLog:
    """A log of rows with ``ticker`` and ``received_at``, partitioned by ``quote_date`` and sequenced by ``order``."""

    def __init__(self, target: Database, table: Table, order: Sequence[str]):
        self.log = target.partitioned(table, "quote_date")
        self._settled = target.snapshots(
            table.extended(f"settled_{table.name}", settled_before=DATE)
        )
        self._order = order

    def extend(
        self,
        new_events: DataFrame,
        write_results: Callable[[DataFrame, list[date]], None],
    ) -> None:
        """Append rows that are not yet in the log, after ``write_results`` has stored the output derived from them.

        The callback receives every row of the unsettled dates plus each ticker's last row before them, and
        the list of unsettled dates that were processed earlier and so may have stale results.
        """
        new_events = materialize(new_events)
        earliest_date, max_received_at = new_events.agg(
            F.min("quote_date"), F.max("received_at")
        ).first()
        if earliest_date is None:
            return
        prior_state, start_date = self._opening(earliest_date)
        reprocessed_dates = [day for day in self.log.partitions() if day >= start_date]
        recent_events = union_all(
            [prior_state, self.log.read(reprocessed_dates), new_events]
        )
        write_results(recent_events, reprocessed_dates)

        settled_before = max(
            start_date, (max_received_at - timedelta(hours=MAX_DELAY_HOURS)).date()
        )
        new_state = get_latest_records(
            recent_events.filter(col("quote_date") < settled_before),
            ["ticker"],
            self._order,
        )
        self._settled.replace(
            new_state.withColumn("settled_before", lit(settled_before))
        )
        self.log.append(new_events)

    def _opening(self, earliest_date: date) -> tuple[DataFrame, date]:
        """Return each ticker's last row before a cutoff date no later than ``earliest_date``, and that cutoff."""
        settled = self._settled.read()
        state = settled.drop("settled_before")
        cutoff_row = settled.select("settled_before").first()
        if cutoff_row is None or cutoff_row.settled_before > earliest_date:
            return state.limit(0), date.min
        return state, cutoff_row.settled_before
