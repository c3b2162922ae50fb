SELECT screen_id, listing.*, count(*) OVER (PARTITION BY screen_id) AS match_count
FROM ${screen_hits} JOIN ${company_search} listing USING (ticker)
