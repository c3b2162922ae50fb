-- Percentiles and score for the rows of a table "members", within each "peer_group".
WITH long AS (
    SELECT peer_group, ticker, metric || '_pctile' AS metric, value
    FROM members
    UNPIVOT (value FOR metric IN (
        pe_ratio, ev_ebitda, pb_ratio, roe, roa, ebitda_margin, net_margin, fcf_yield, revenue_growth
    ))
), ranks AS (
    SELECT peer_group, ticker, metric,
           (rank() OVER (PARTITION BY peer_group, metric ORDER BY value)
               + (count(*) OVER (PARTITION BY peer_group, metric, value) - 1) / 2)
               / count(*) OVER (PARTITION BY peer_group, metric) * 100 AS percentile
    FROM long
), wide AS (
    PIVOT ranks
    ON metric IN (
        'pe_ratio_pctile', 'ev_ebitda_pctile', 'pb_ratio_pctile', 'roe_pctile', 'roa_pctile',
        'ebitda_margin_pctile', 'net_margin_pctile', 'fcf_yield_pctile', 'revenue_growth_pctile'
    )
    USING max(percentile)
    GROUP BY peer_group, ticker
), sides AS (
    SELECT *,
           [roe_pctile, roa_pctile, ebitda_margin_pctile, net_margin_pctile, fcf_yield_pctile,
            revenue_growth_pctile] AS strong,
           [pe_ratio_pctile, ev_ebitda_pctile, pb_ratio_pctile] AS dear
    FROM members LEFT JOIN wide USING (peer_group, ticker)
)
SELECT * EXCLUDE (strong, dear),
       round_even((list_sum(strong) / list_count(strong) - list_sum(dear) / list_count(dear)) * 10, 0) / 10
           AS composite_score
FROM sides
