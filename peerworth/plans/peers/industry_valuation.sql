WITH members AS (
    SELECT *, [sector, industry] AS peer_group, count(*) OVER (PARTITION BY sector, industry) AS size
    FROM ${current_peers} JOIN companies USING (ticker, sector)
    WHERE industry IS NOT NULL
    QUALIFY size >= 5
)
SELECT ticker, c.sector, c.industry,
       CASE WHEN i.size IS NULL THEN 'sector' ELSE 'industry' END AS peer_level,
       coalesce(i.size, count(*) OVER (PARTITION BY c.sector)) AS peer_count,
       CASE WHEN i.size IS NULL THEN s.composite_score ELSE i.composite_score END AS composite_score,
       s.composite_score AS sector_score
FROM ${comparative_valuation} s JOIN companies c USING (ticker) LEFT JOIN ${group_scores} i USING (ticker)
