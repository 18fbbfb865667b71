WITH RECURSIVE candidates AS (
    SELECT user_id, window_start, user_session, total_cart_value, propensity_score
    FROM closed_carts
    WHERE feed = 'backlog' AND is_vip AND user_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, window_start ORDER BY total_cart_value DESC, user_session NULLS FIRST
    ) = 1
),
alerts (user_id, window_start, alert_no) AS (
    SELECT user_id, min(window_start), 1 FROM candidates GROUP BY user_id
    UNION ALL
    SELECT user_id, min(candidates.window_start), alert_no + 1
    FROM alerts JOIN candidates USING (user_id)
    WHERE candidates.window_start >= alerts.window_start + INTERVAL 60 MINUTE
    GROUP BY user_id, alert_no
)
SELECT candidates.*, alert_no FROM candidates JOIN alerts USING (user_id, window_start)
