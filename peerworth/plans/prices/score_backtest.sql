WITH deciles AS (
    SELECT ticker, ceil(10 * (rank() OVER by_score + count(*) OVER by_score) / (2 * count(*) OVER ()))::INT AS decile
    FROM ${comparative_valuation}
    WHERE composite_score IS NOT NULL
    WINDOW by_score AS (ORDER BY composite_score)
), gains AS (
    SELECT ticker, (q.price / m.price - 1) * 100 AS gain
    FROM market_data m JOIN ${newest_quotes} q USING (ticker)
    WHERE isfinite(m.price) AND m.price > 0 AND quote_date > as_of_date
)
SELECT decile, count(*) AS company_count, count(gain) AS return_count, avg(gain) AS mean_return,
       median(gain) AS median_return, avg((gain > 0)::INT) AS gain_share
FROM deciles LEFT JOIN gains USING (ticker)
GROUP BY decile
