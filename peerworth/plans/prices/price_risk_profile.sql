WITH days AS (
    SELECT *, ln(price / lag(price) OVER in_time) AS log_return, (1 - price / max(price) OVER in_time) * 100 AS fall
    FROM ${daily_closes}
    WINDOW in_time AS (PARTITION BY ticker ORDER BY quote_date)
)
SELECT ticker, count(*)::INT AS day_count,
       (arg_max(price, quote_date) / arg_min(price, quote_date) - 1) * 100 AS total_return,
       stddev_samp(log_return) AS volatility, max(fall) AS max_drawdown,
       first(quote_date ORDER BY fall DESC, quote_date) FILTER (fall > 0) AS trough_date
FROM days
GROUP BY ticker
