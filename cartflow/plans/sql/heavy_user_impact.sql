WITH windows AS (
    SELECT user_id, count(*) AS events FROM history_events GROUP BY user_id, window_start
),
users AS (
    SELECT user_id, sum(events)::BIGINT AS events, max(events) AS peak_window_events
    FROM windows
    GROUP BY user_id
)
SELECT
    user_id,
    (row_number() OVER (ORDER BY events DESC, user_id))::INTEGER AS user_rank,
    events,
    events / (SELECT count(*) FROM history_events) AS event_share,
    sessions,
    peak_window_events,
    abandoned_carts,
    revenue_at_risk
FROM users JOIN user_propensity_profile USING (user_id)
QUALIFY user_rank <= 20
