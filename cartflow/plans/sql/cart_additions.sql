-- The history's cart events, and whether each one's cart was abandoned.
SELECT
    *,
    count(*) FILTER (event_type = 'purchase')
        OVER (PARTITION BY window_start, user_id, user_session) = 0 AS is_abandoned,
    coalesce(nullif(category_code, ''), 'unknown') AS category
FROM history_events
QUALIFY event_type = 'cart'
