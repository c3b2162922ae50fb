-- The stored prices and caps, with NaN and infinite values as null.
SELECT ticker,
       CASE WHEN isfinite(price) THEN price END AS price,
       CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap
FROM market_data
