WITH winners AS (
    SELECT ticker, q.price, q.market_cap, quote_date AS as_of_date,
           CASE WHEN m.ticker IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ${newest_quotes} q LEFT JOIN market_data m USING (ticker)
    WHERE (m.as_of_date > quote_date) IS NOT TRUE
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM market_data ANTI JOIN winners USING (ticker)
