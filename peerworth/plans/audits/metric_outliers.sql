WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY sector, metric) AS sector_median
    FROM ${peer_values} WHERE value IS NOT NULL
)
SELECT ticker, metric, sector, value, sector_median,
       median(abs(value - sector_median)) OVER peers AS spread,
       6745e-4 * (value - sector_median) / nullif(spread, 0) AS robust_z
FROM centred
WINDOW peers AS (PARTITION BY sector, metric)
QUALIFY count(*) OVER peers >= 5 AND abs(robust_z) > 3.5
