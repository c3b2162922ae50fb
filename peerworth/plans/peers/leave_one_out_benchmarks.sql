WITH long AS (SELECT * FROM ${peer_values})
SELECT own.ticker, own.metric, own.sector, own.value, count(other.value) AS other_count,
       avg(other.value) AS other_mean, median(other.value) AS other_median
FROM long own
LEFT JOIN long other ON other.sector = own.sector AND other.metric = own.metric AND other.ticker <> own.ticker
GROUP BY ALL
