-- Each usable company change once.
SELECT DISTINCT * FROM company_feed
WHERE ticker IS NOT NULL AND effective_at IS NOT NULL
  AND (kind = 'delist' OR kind = 'upsert' AND name IS NOT NULL AND sector IS NOT NULL)
