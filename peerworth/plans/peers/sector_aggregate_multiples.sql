WITH members AS (
    SELECT *, sum(market_cap) OVER (PARTITION BY sector) AS sector_cap, sum(market_cap) OVER () AS all_caps
    FROM ${latest_statements} JOIN companies USING (ticker) JOIN ${finite_quotes} USING (ticker)
    WHERE market_cap > 0
)
SELECT sector, count(*) AS member_count, sum(market_cap) AS total_cap,
       sum(market_cap) FILTER (net_income IS NOT NULL) / nullif(sum(net_income), 0) AS aggregate_pe,
       sum(market_cap) FILTER (total_equity IS NOT NULL) / nullif(sum(total_equity), 0) AS aggregate_pb,
       sum(market_cap / all_caps) * 100 AS cap_share,
       sum(pow(market_cap / sector_cap, 2)) AS concentration,
       first(ticker ORDER BY market_cap DESC, ticker) AS largest_ticker
FROM members
GROUP BY sector
