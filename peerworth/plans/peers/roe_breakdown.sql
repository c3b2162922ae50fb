WITH factors AS (
    SELECT ticker, sector, net_income / revenue AS margin, revenue / total_assets AS turnover,
           total_assets / total_equity AS leverage
    FROM ${latest_statements} JOIN companies USING (ticker)
    WHERE net_income > 0 AND revenue > 0 AND total_assets > 0 AND total_equity > 0
)
SELECT *,
       margin / median(margin) OVER peers AS margin_vs_sector,
       turnover / median(turnover) OVER peers AS turnover_vs_sector,
       leverage / median(leverage) OVER peers AS leverage_vs_sector,
       CASE greatest(margin_vs_sector, turnover_vs_sector, leverage_vs_sector)
           WHEN margin_vs_sector THEN 'margin' WHEN turnover_vs_sector THEN 'turnover' ELSE 'leverage'
       END AS strongest_factor
FROM factors
WINDOW peers AS (PARTITION BY sector)
