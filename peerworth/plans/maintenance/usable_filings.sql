-- Each usable filing once.
SELECT DISTINCT * FROM filing_feed
WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL AND filed_at IS NOT NULL AND kind IN ('report', 'withdraw')
