WITH long AS (
    SELECT ticker, sector, replace(metric, '_pctile', '') AS metric, value
    FROM ${comparative_valuation} UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_pctile')))
), pairs AS (
    SELECT sector, a.metric AS metric_a, b.metric AS metric_b,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM long a JOIN long b USING (ticker, sector)
    WHERE a.metric < b.metric
)
SELECT sector, metric_a, metric_b, count(x) AS pair_count,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY sector, metric_a, metric_b
