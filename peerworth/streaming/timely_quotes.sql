-- The usable quotes that were received within a day.
SELECT * FROM ${usable_quotes} WHERE received_at <= quoted_at + INTERVAL 24 HOURS
