SELECT sector, ticker, pe_ratio, roe,
       CASE WHEN area >= 0 THEN greatest(10, sqrt(area) / 8) END AS bubble_size
FROM (
    SELECT *, coalesce(nullif(pe_ratio, 0), 1) * coalesce(nullif(revenue, 0), 1) AS area
    FROM ${current_peers}
)
