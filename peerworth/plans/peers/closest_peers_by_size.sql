WITH members AS (
    SELECT ticker, sector, revenue FROM ${latest_statements} JOIN companies USING (ticker) WHERE revenue > 0
), pairs AS (
    SELECT a.ticker, sector, b.ticker AS peer_ticker,
           greatest(a.revenue, b.revenue) / least(a.revenue, b.revenue) AS size_ratio
    FROM members a JOIN members b USING (sector)
    WHERE a.ticker <> b.ticker
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY size_ratio, peer_ticker))::INT AS position,
       sector, peer_ticker, size_ratio
FROM pairs
QUALIFY position <= 5
