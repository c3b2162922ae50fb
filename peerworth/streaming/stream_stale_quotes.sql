SELECT ticker, quoted_at AS last_quoted_at, lead(quoted_at) OVER (PARTITION BY ticker ORDER BY quoted_at) AS resumed_at
FROM (SELECT DISTINCT ticker, quoted_at FROM ${timely_quotes})
QUALIFY coalesce(resumed_at, max(quoted_at) OVER ()) > quoted_at + INTERVAL 168 HOURS
