WITH zoned AS (
    SELECT quote_id, ticker, quoted_at, price / (net_income / shares_outstanding) AS pe_ratio,
           CASE WHEN pe_ratio < pe_low THEN 'cheap' WHEN pe_ratio > pe_high THEN 'rich' ELSE 'fair' END AS to_zone
    FROM ${timely_quotes}
    JOIN ${latest_statements} USING (ticker)
    JOIN companies USING (ticker)
    JOIN sector_assumptions USING (sector)
    WHERE net_income > 0 AND shares_outstanding > 0
)
SELECT quote_id, ticker, quoted_at, pe_ratio,
       lag(to_zone) OVER (PARTITION BY ticker ORDER BY quoted_at, quote_id) AS from_zone, to_zone
FROM zoned
QUALIFY from_zone <> to_zone
