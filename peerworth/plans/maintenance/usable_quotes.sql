-- Each usable quote once, with its date.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap),
       quoted_at::DATE AS quote_date
FROM quote_feed
WHERE ticker IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(price) AND price > 0
