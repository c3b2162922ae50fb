-- The change that decides each ticker.
SELECT * FROM ${usable_changes}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY effective_at DESC, change_id DESC) = 1
