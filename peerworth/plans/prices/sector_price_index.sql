WITH closes AS (SELECT * FROM ${daily_closes}), grid AS (
    SELECT ticker, sector, price, market_cap, unnest((SELECT list(DISTINCT quote_date) FROM closes)) AS quote_date
    FROM companies JOIN ${finite_quotes} USING (ticker)
    WHERE price > 0 AND market_cap > 0
)
SELECT sector, g.quote_date,
       100 * sum(coalesce(c.price, g.price) / g.price * g.market_cap) / sum(g.market_cap) AS index_level,
       count(*) AS member_count, count(*) FILTER (c.quote_date = g.quote_date) AS quoted_count
FROM grid g ASOF LEFT JOIN closes c ON g.ticker = c.ticker AND g.quote_date >= c.quote_date
GROUP BY sector, g.quote_date
