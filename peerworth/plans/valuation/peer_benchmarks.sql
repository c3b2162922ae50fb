PIVOT ${rounded_sector_statistics}
ON metric IN (
    'revenue_growth', 'ebitda_margin', 'net_margin', 'roe', 'roa', 'debt_to_equity', 'current_ratio',
    'fcf_yield', 'pe_ratio', 'ev_ebitda', 'pb_ratio'
)
USING max(mean_value) AS mean, max(median_value) AS median
GROUP BY sector
