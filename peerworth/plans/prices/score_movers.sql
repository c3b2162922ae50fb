WITH merged AS (
    SELECT * FROM ${merge_quotes}
), new_board AS (
    WITH market_data AS (SELECT * FROM merged) SELECT * FROM ${valuation_ledger}
)
SELECT ticker, o.sector, o.composite_score AS old_score, n.composite_score AS new_score,
       round(new_score - old_score, 1) AS score_change, o.position AS old_position, n.position AS new_position,
       o.position - n.position AS places_gained
FROM ${valuation_ledger} o JOIN new_board n USING (ticker)
