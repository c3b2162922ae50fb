WITH listings AS (
    SELECT ticker, sector, composite_score AS original_score, coalesce(primary_ticker, ticker) AS company
    FROM ${comparative_valuation} LEFT JOIN ${duplicate_groups} USING (ticker)
), kept AS (
    SELECT ticker, original_score, count(*) OVER (PARTITION BY sector, company) AS listing_count
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY sector, company ORDER BY original_score IS NULL, ticker) = 1
), members AS (
    SELECT *, sector AS peer_group FROM kept JOIN ${current_peers} USING (ticker)
)
SELECT ticker, sector, listing_count, count(*) OVER (PARTITION BY sector) AS peer_count,
       COLUMNS('_pctile'), composite_score, original_score
FROM ${group_scores}
