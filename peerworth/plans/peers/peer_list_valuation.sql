WITH members AS (
    SELECT * FROM (SELECT DISTINCT list_id AS peer_group, ticker FROM peer_lists)
    JOIN ${current_peers} USING (ticker)
)
SELECT peer_group AS list_id, ticker, count(*) OVER (PARTITION BY peer_group) AS peer_count,
       COLUMNS('_pctile'), composite_score
FROM ${group_scores}
