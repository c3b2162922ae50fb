WITH spans AS (
    SELECT ticker, count(*)::INT AS year_count, avg(roe) AS mean_roe, sum(fcf) AS total_fcf,
           CASE WHEN count(ebitda_margin) > 1 THEN regr_slope(ebitda_margin, fiscal_year) END AS margin_slope,
           list({'year': fiscal_year, 'revenue': revenue} ORDER BY fiscal_year) FILTER (revenue IS NOT NULL) AS r
    FROM ${compute_metrics}
    WHERE fiscal_year >= (SELECT max(fiscal_year) - 4 FROM financials)
    GROUP BY ticker
)
SELECT ticker, year_count,
       CASE WHEN len(r) > 1 AND r[1].revenue > 0 AND r[-1].revenue > 0
            THEN (pow(r[-1].revenue / r[1].revenue, 1 / (r[-1].year - r[1].year)) - 1) * 100 END AS revenue_cagr,
       mean_roe, total_fcf, margin_slope
FROM spans
