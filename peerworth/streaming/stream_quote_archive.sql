SELECT received_at::DATE AS received_date,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN quoted_at IS NULL THEN 'no_time'
            WHEN isfinite(price) AND price > 0 THEN 'archived' ELSE 'bad_price' END AS outcome,
       count(*) AS message_count, count(DISTINCT ticker) AS ticker_count,
       count(*) FILTER (received_at > quoted_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM quote_feed)
GROUP BY ALL
