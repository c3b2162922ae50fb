SELECT CASE grouping(sector, industry, country)
           WHEN 7 THEN 'market' WHEN 3 THEN 'sector' WHEN 1 THEN 'industry' ELSE 'country' END AS peer_level,
       sector, industry, country, metric, count(*) AS peer_count, count(value) AS value_count,
       avg(value) AS mean_value, median(value) AS median_value
FROM ${peer_values} JOIN companies USING (ticker, sector)
GROUP BY metric, GROUPING SETS ((), (sector), (sector, industry), (country))
