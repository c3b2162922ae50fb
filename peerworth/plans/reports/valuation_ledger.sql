SELECT row_number() OVER (ORDER BY composite_score DESC NULLS LAST, ticker) AS position,
       ticker, name, sector, pe_ratio, ev_ebitda, roe, composite_score,
       CASE WHEN composite_score >= 0 THEN 'up' WHEN composite_score < 0 THEN 'down' END AS direction,
       least(100, list_sum([0, roe_pctile, roa_pctile, ebitda_margin_pctile, net_margin_pctile,
                            fcf_yield_pctile, revenue_growth_pctile]) / 6) AS quality_score,
       least(100, list_sum([0, pe_ratio_pctile, ev_ebitda_pctile, pb_ratio_pctile]) / 3) AS value_score,
       quality_score / 100 * 50 AS quality_width,
       value_score / 100 * 50 AS value_width
FROM ${comparative_valuation} JOIN companies USING (ticker, sector)
