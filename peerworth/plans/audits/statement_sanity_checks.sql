WITH rules AS (
    SELECT ticker, fiscal_year,
           unnest(['ebit_above_ebitda', 'ebitda_above_revenue', 'cash_above_current_assets',
                   'current_above_total_assets', 'equity_above_assets', 'negative_capex']) AS rule_name,
           unnest([ebit, ebitda, cash_and_equiv, current_assets, total_equity, 0]) AS left_value,
           unnest([ebitda, revenue, current_assets, total_assets, total_assets, capex]) AS right_value
    FROM ${finite_statements}
    UNION ALL
    SELECT ticker, fiscal_year, 'cap_mismatch', abs(market_cap - price * shares_outstanding),
           5e-2 * abs(market_cap)
    FROM ${latest_statements} JOIN ${finite_quotes} USING (ticker)
)
SELECT * FROM rules WHERE left_value > right_value
