WITH activity AS (
    SELECT
        user_id,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT nullif(user_session, '')) AS sessions,
        max(event_ts) AS last_seen_at,
        coalesce(sum(exact_price) FILTER (event_type = 'purchase'), 0)::DOUBLE AS spent
    FROM history_events
    WHERE user_id <> ''
    GROUP BY user_id
),
abandoned AS (
    SELECT
        user_id,
        count(*) AS left_carts,
        sum(total_cart_value) AS left_value,
        first(propensity_score ORDER BY window_start DESC, propensity_score DESC) AS latest_score
    FROM history_carts
    GROUP BY user_id
)
SELECT activity.*, coalesce(left_carts, 0) AS abandoned_carts,
    coalesce(left_value, 0) AS revenue_at_risk, latest_score
FROM activity LEFT JOIN abandoned USING (user_id)
