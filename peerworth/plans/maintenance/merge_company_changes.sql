WITH decided AS (SELECT * FROM ${deciding_changes})
SELECT ticker, name, sector, industry, country, currency, change_id FROM decided WHERE kind = 'upsert'
UNION ALL
SELECT *, NULL FROM companies ANTI JOIN decided USING (ticker)
