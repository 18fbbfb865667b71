WITH purchases AS (
    SELECT user_id, event_ts, list(user_session) AS sessions
    FROM history_events
    WHERE event_type = 'purchase'
    GROUP BY user_id, event_ts
)
SELECT
    window_start,
    carts.user_id,
    user_session,
    propensity_score,
    event_ts AS next_purchase_at,
    coalesce(event_ts < window_end + INTERVAL 24 HOUR, false) AS recovered,
    coalesce(user_session <> '' AND list_contains(sessions, user_session), false) AS same_session
FROM history_carts AS carts
ASOF LEFT JOIN purchases ON purchases.user_id = carts.user_id AND carts.window_end <= event_ts
WHERE carts.user_id <> ''
