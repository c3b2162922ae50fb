SELECT quote_id, ticker, quoted_at, price, list_median(around) AS neighbour_median,
       price / neighbour_median AS price_ratio
FROM (
    SELECT *, list(price) OVER (PARTITION BY ticker ORDER BY quoted_at, quote_id
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS around
    FROM ${usable_quotes}
)
WHERE len(around) >= 4 AND (price_ratio > 2 OR price_ratio < 0.5)
