WITH RECURSIVE links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there FROM ${duplicate_listings}
), reached(ticker, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
)
SELECT ticker, min(other) AS primary_ticker, count(*) AS group_size FROM reached GROUP BY ticker
