SELECT ticker, quote_date, first(price ORDER BY quoted_at, quote_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY quoted_at, quote_id) AS close_price, count(*) AS quote_count
FROM ${timely_quotes}
GROUP BY ticker, quote_date
