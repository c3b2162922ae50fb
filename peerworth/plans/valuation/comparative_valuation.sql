WITH members AS (SELECT *, sector AS peer_group FROM ${current_peers})
SELECT * EXCLUDE (peer_group) FROM ${group_scores}
