-- The features and score of every window, user and session, for each way of choosing the events.
WITH events AS (
    SELECT 'history' AS feed, * FROM history_events
    UNION ALL BY NAME
    SELECT 'backlog' AS feed, * FROM topic_events
    UNION ALL BY NAME
    SELECT 'daily' AS feed, * FROM daily_run_events WHERE event_ts IS NOT NULL AND NOT is_dropped
    UNION ALL BY NAME
    SELECT 'guarded' AS feed, * FROM topic_events WHERE event_ts <= appended_at + INTERVAL 60 SECOND
    UNION ALL BY NAME
    SELECT 'distinct' AS feed, event_ts, window_start, window_end, event_type, product_id, user_id,
        user_session, exact_price, min(float_price) AS float_price
    FROM topic_events
    GROUP BY ALL
),
features AS (
    SELECT
        feed,
        window_start,
        window_end,
        user_id,
        user_session,
        count(*) FILTER (event_type = 'cart') AS cart_count,
        count(*) FILTER (event_type = 'view') AS view_count,
        count(*) FILTER (event_type = 'purchase') AS purchase_count,
        sum(CASE WHEN event_type = 'cart' THEN float_price::DOUBLE ELSE 0 END) AS raw_value,
        sum(CASE WHEN event_type = 'cart' THEN exact_price ELSE 0 END) AS exact_value,
        window_end <= max(max(event_ts)) OVER (PARTITION BY feed) - INTERVAL 10 MINUTE AS is_closed
    FROM events
    GROUP BY feed, window_start, window_end, user_id, user_session
)
SELECT
    *,
    cart_count > 0 AND purchase_count = 0 AS is_abandoned,
    round(raw_value, 2) AS total_cart_value,
    40 + CASE WHEN cart_count > 1 THEN 15 ELSE 0 END
        + CASE WHEN view_count > 20 THEN -10 WHEN view_count >= 5 THEN 10 ELSE 0 END
        AS count_points,
    least(99, count_points
        + CASE WHEN raw_value >= 1000 THEN 35 WHEN raw_value >= 500 THEN 15 ELSE 0 END)
        AS propensity_score,
    total_cart_value >= 500 AND propensity_score >= 75 AS is_vip
FROM features
