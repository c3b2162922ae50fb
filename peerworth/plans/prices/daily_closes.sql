-- Each ticker's last usable quote of each day.
SELECT * FROM ${usable_quotes}
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY quoted_at DESC, quote_id DESC) = 1
