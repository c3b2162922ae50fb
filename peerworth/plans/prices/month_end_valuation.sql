WITH quotes AS (
    SELECT * FROM ${usable_quotes}
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT last_day(quote_date)) FROM quotes)) AS peer_group
    FROM ${current_peers}
), members AS (
    SELECT g.* REPLACE (
               price / nullif(net_income / nullif(shares_outstanding, 0), 0) AS pe_ratio,
               (market_cap + total_debt - cash_and_equiv) / nullif(ebitda, 0) AS ev_ebitda,
               market_cap / nullif(total_equity, 0) AS pb_ratio,
               fcf / nullif(market_cap, 0) * 100 AS fcf_yield
           ), price
    FROM grid g LEFT JOIN quotes q ON q.ticker = g.ticker AND q.quote_date <= g.peer_group
    QUALIFY row_number() OVER (PARTITION BY g.ticker, peer_group ORDER BY quoted_at DESC, quote_id DESC) = 1
), monthly AS (
    SELECT * REPLACE ((peer_group, sector)::VARCHAR AS peer_group), peer_group AS month_end FROM members
)
SELECT month_end, ticker, sector, price, pe_ratio, pe_ratio_pctile, composite_score
FROM (WITH members AS (SELECT * FROM monthly) SELECT * FROM ${group_scores})
