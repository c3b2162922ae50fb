WITH RECURSIVE picks AS (
    SELECT DISTINCT list_id, ticker FROM peer_lists SEMI JOIN companies USING (ticker)
), links AS (
    SELECT a.ticker AS here, b.ticker AS there
    FROM picks a JOIN picks b USING (list_id)
    GROUP BY ALL
    HAVING count(*) >= 2
), reached(ticker, other) AS (
    SELECT ticker, ticker FROM companies
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other
), assigned AS (
    SELECT ticker, min(other) AS community FROM reached GROUP BY ticker
)
SELECT ticker, community, count(*) OVER together AS community_size,
       count(DISTINCT sector) OVER together AS sector_count
FROM assigned JOIN companies USING (ticker)
WINDOW together AS (PARTITION BY community)
