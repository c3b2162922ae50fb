WITH states AS (
    SELECT ticker, CASE WHEN kind = 'upsert' THEN sector END AS sector, effective_at AS valid_from
    FROM ${usable_changes}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY ticker, effective_at)
    UNION ALL
    SELECT ticker, sector, NULL FROM companies
), turns AS (
    SELECT * FROM states
    QUALIFY sector IS DISTINCT FROM lag(sector) OVER (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
)
SELECT ticker, (count(sector) OVER in_time)::INT AS version, sector, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
QUALIFY sector IS NOT NULL
