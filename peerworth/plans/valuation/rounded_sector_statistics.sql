-- The mean and median of each sector and metric, to two decimals.
SELECT sector, metric,
       round_even(avg(value) * 100, 0) / 100 AS mean_value,
       round_even((quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 * 100, 0) / 100
           AS median_value
FROM ${peer_values}
GROUP BY sector, metric
