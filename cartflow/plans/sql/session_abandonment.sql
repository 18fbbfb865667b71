WITH events AS (
    SELECT
        *,
        bool_or(event_type = 'purchase') OVER (PARTITION BY window_start, user_id, user_session)
            AS window_buys
    FROM history_events
    WHERE user_session <> ''
)
SELECT
    user_id,
    user_session,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    max(event_ts) FILTER (event_type = 'cart') AS last_cart_at,
    CASE
        WHEN purchase_count = 0 THEN 'abandoned'
        WHEN max(event_ts) FILTER (event_type = 'purchase') >= last_cart_at THEN 'bought'
        ELSE 'carted_again'
    END AS outcome,
    count(DISTINCT window_start) FILTER (event_type = 'cart' AND NOT window_buys) AS flagged_windows
FROM events
GROUP BY user_id, user_session
HAVING cart_count > 0
