WITH closes AS (SELECT * FROM ${daily_closes}), on_file AS (
    SELECT c.quote_date, v.*
    FROM closes c JOIN ${statement_versions} v USING (ticker)
    WHERE v.filed_at IS NULL OR v.filed_at <= c.quoted_at
    QUALIFY row_number() OVER (PARTITION BY ticker, quote_date, fiscal_year
                               ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1 AND kind = 'report'
), used AS (
    SELECT * FROM on_file QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker, quote_date)
)
SELECT ticker, quote_date, price, fiscal_year, filing_id,
       price / nullif(net_income / nullif(shares_outstanding, 0), 0) AS pe_ratio,
       market_cap / nullif(total_equity, 0) AS pb_ratio
FROM closes LEFT JOIN used USING (ticker, quote_date)
