WITH RECURSIVE delisted AS (
    SELECT ticker, successor FROM ${deciding_changes} WHERE kind = 'delist'
), walks(ticker, reached, earlier) AS (
    SELECT ticker, ticker, []::VARCHAR[] FROM delisted
    UNION ALL
    SELECT w.ticker, d.successor, list_append(earlier, reached)
    FROM walks w JOIN delisted d ON d.ticker = w.reached
    WHERE d.successor IS NOT NULL AND NOT list_contains(earlier, reached)
), ends AS (
    SELECT *, list_contains(earlier, reached) AS loops FROM walks
    QUALIFY len(earlier) = max(len(earlier)) OVER (PARTITION BY ticker)
)
SELECT ticker, CASE WHEN NOT loops THEN reached END AS final_ticker,
       CASE WHEN NOT loops THEN len(earlier)::INT END AS hops,
       CASE WHEN loops THEN 'loop'
            WHEN reached IN (SELECT ticker FROM ${merge_company_changes}) THEN 'listed' ELSE 'ended' END AS status
FROM ends
