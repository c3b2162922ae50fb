SELECT f.filing_id, f.ticker, f.fiscal_year,
       last(price ORDER BY quoted_at, quote_id) FILTER (quoted_at < filed_at) AS price_before,
       first(price ORDER BY quoted_at, quote_id) FILTER (quoted_at >= filed_at) AS price_after,
       count(*) FILTER (quoted_at >= filed_at) AS quotes_after,
       (price_after / price_before - 1) * 100 AS move_pct
FROM ${usable_filings} f
LEFT JOIN ${timely_quotes} q
  ON q.ticker = f.ticker AND quoted_at BETWEEN filed_at - INTERVAL 168 HOURS AND filed_at + INTERVAL 168 HOURS
WHERE kind = 'report' AND f.received_at <= filed_at + INTERVAL 24 HOURS
GROUP BY f.filing_id, f.ticker, f.fiscal_year
