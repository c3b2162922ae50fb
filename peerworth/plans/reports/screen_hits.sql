-- The companies that match each saved screen's sector and text.
SELECT s.screen_id, s.bounds, c.ticker, c.name, c.sector
FROM saved_screens s JOIN companies c
  ON coalesce(s.sector, 'ALL') IN ('ALL', c.sector)
 AND (contains(lower(c.ticker), lower(coalesce(s.search_text, '')))
      OR contains(lower(c.name), lower(coalesce(s.search_text, ''))))
