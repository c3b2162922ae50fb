WITH hits AS (
    SELECT screen_id, ticker, bounds, composite_score,
           MAP {'revenue_growth': revenue_growth, 'ebitda_margin': ebitda_margin, 'net_margin': net_margin,
                'roe': roe, 'roa': roa, 'debt_to_equity': debt_to_equity, 'current_ratio': current_ratio,
                'fcf': fcf, 'fcf_yield': fcf_yield, 'pe_ratio': pe_ratio, 'ev_ebitda': ev_ebitda,
                'pb_ratio': pb_ratio} AS metrics
    FROM ${screen_hits} JOIN ${comparative_valuation} USING (ticker)
), failed AS (
    SELECT screen_id, ticker
    FROM (SELECT *, unnest(bounds) AS bound FROM hits)
    WHERE (metrics[bound.metric] IS NOT NULL
           AND (bound.low IS NULL OR metrics[bound.metric] >= bound.low)
           AND (bound.high IS NULL OR metrics[bound.metric] <= bound.high)) IS NOT TRUE
)
SELECT screen_id, ticker, composite_score,
       row_number() OVER (PARTITION BY screen_id ORDER BY composite_score DESC NULLS LAST, ticker) AS position
FROM hits ANTI JOIN failed USING (screen_id, ticker)
