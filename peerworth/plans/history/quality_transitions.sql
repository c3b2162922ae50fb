WITH quintiles AS (
    SELECT ticker, fiscal_year, sector,
           ceil(5 * (rank() OVER by_roe + count(*) OVER by_roe)
                / (2 * count(*) OVER (PARTITION BY sector, fiscal_year)))::INT AS quintile
    FROM ${compute_metrics} JOIN companies USING (ticker)
    WHERE roe IS NOT NULL
    WINDOW by_roe AS (PARTITION BY sector, fiscal_year ORDER BY roe)
)
SELECT a.sector, a.quintile AS from_quintile, b.quintile AS to_quintile, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.sector, a.quintile) AS share
FROM quintiles a JOIN quintiles b ON a.ticker = b.ticker AND a.fiscal_year + 1 = b.fiscal_year
GROUP BY a.sector, a.quintile, b.quintile
