WITH raw AS (
    SELECT ticker, sector, price, CASE WHEN shares_outstanding > 0 THEN shares_outstanding END AS shares,
           CASE WHEN net_income > 0 THEN
               median(pe_ratio) FILTER (pe_ratio > 0) OVER peers * net_income / shares END AS by_pe,
           CASE WHEN ebitda > 0 THEN
               (median(ev_ebitda) FILTER (ev_ebitda > 0) OVER peers * ebitda - total_debt + cash_and_equiv)
               / shares END AS by_ev,
           CASE WHEN total_equity > 0 THEN
               median(pb_ratio) FILTER (pb_ratio > 0) OVER peers * total_equity / shares END AS by_pb
    FROM ${current_peers} LEFT JOIN market_data USING (ticker)
    WINDOW peers AS (PARTITION BY sector)
)
SELECT ticker, sector, price,
       CASE WHEN by_pe > 0 THEN by_pe END AS price_by_pe,
       CASE WHEN by_ev > 0 THEN by_ev END AS price_by_ev,
       CASE WHEN by_pb > 0 THEN by_pb END AS price_by_pb,
       list_avg([price_by_pe, price_by_ev, price_by_pb]) AS implied_price,
       CASE WHEN isfinite(price) AND price > 0 THEN (implied_price / price - 1) * 100 END AS upside_pct
FROM raw
