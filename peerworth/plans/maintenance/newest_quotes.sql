-- Each ticker's newest usable quote.
SELECT * FROM ${usable_quotes}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quoted_at DESC, quote_id DESC) = 1
