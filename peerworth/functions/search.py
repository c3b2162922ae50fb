"""Filter predicates for company screens."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, forall, lit, lower, nullif, when

from peerworth.schemas import ALL_METRICS

ANY_SECTOR = "ALL"


def normalize_sector_filter(sector: Column) -> Column:
    """Return the requested sector, or null if the filter matches all sectors."""
    return nullif(sector, lit(ANY_SECTOR))


def matches_sector(sector: Column) -> Column:
    """Return whether the company's sector equals the given one. 'ALL' or null matches any sector."""
    sector_filter = normalize_sector_filter(sector)
    return sector_filter.isNull() | (col("sector") == sector_filter)


def matches_text(text: Column) -> Column:
    """Return whether the ticker or name contains the text, ignoring case. Wildcards are not supported."""
    search_term = lower(coalesce(text, lit("")))
    return lower("ticker").contains(search_term) | lower("name").contains(search_term)


def within_bounds(bounds: Column) -> Column:
    """Return whether the company's metrics satisfy every (metric, low, high) struct in the array.

    A null limit is unbounded. A null metric value, an unknown metric or a null element fails the check.
    """

    def satisfies_bound(bound: Column) -> Column:
        value = coalesce(
            *(when(bound["metric"] == name, col(name)) for name in ALL_METRICS)
        )
        in_range = value.between(
            coalesce(bound["low"], value), coalesce(bound["high"], value)
        )
        return coalesce(in_range, lit(False))

    return bounds.isNull() | forall(bounds, satisfies_bound)
