WITH points AS (
    SELECT * FROM ${current_peers} WHERE total_equity > 0 AND pb_ratio > 0 AND roe IS NOT NULL
), lines AS (
    SELECT sector, count(*) AS point_count, point_count >= 3 AND count(DISTINCT roe) > 1 AS fitted,
           CASE WHEN fitted THEN regr_slope(ln(pb_ratio), roe) END AS slope,
           CASE WHEN fitted THEN regr_intercept(ln(pb_ratio), roe) END AS intercept
    FROM points GROUP BY sector
)
SELECT ticker, sector, point_count, slope, intercept, exp(intercept + slope * roe) AS fair_pb,
       pb_ratio / fair_pb AS price_to_fair
FROM points JOIN lines USING (sector)
