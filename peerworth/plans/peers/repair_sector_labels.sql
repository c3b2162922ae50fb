WITH spellings AS (
    SELECT sector, first(sector) OVER (
        PARTITION BY regexp_replace(trim(lower(sector), ' '), ' +', ' ', 'g') ORDER BY count(*) DESC, sector
    ) AS clean_sector
    FROM companies GROUP BY sector
), earlier AS (
    SELECT ticker, composite_score AS old_score, true AS is_peer FROM ${comparative_valuation}
), members AS (
    SELECT *, clean_sector AS peer_group FROM ${current_peers} JOIN spellings USING (sector)
)
SELECT ticker, sector, clean_sector,
       count(is_peer) OVER (PARTITION BY sector) AS old_peers,
       count(is_peer) OVER (PARTITION BY clean_sector) AS new_peers,
       old_score, new_score
FROM companies JOIN spellings USING (sector)
LEFT JOIN earlier USING (ticker)
LEFT JOIN (SELECT ticker, composite_score AS new_score FROM ${group_scores}) USING (ticker)
