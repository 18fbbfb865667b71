WITH history AS (
    SELECT
        user_id,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        sum(exact_price) FILTER (event_type = 'purchase') AS spend,
        max(event_ts) FILTER (event_type = 'purchase') AS last_purchase_at
    FROM history_events
    WHERE user_id <> '' AND event_ts < TIMESTAMP '2025-03-31'
    GROUP BY user_id
)
SELECT
    window_start, user_id, user_session, total_cart_value, propensity_score,
    coalesce(purchases, 0) AS past_purchases,
    coalesce(spend, 0)::DOUBLE AS past_spend,
    last_purchase_at,
    CASE
        WHEN coalesce(user_id, '') = '' THEN 'anonymous'
        WHEN purchases > 0 THEN 'buyer'
        WHEN purchases = 0 THEN 'browser'
        ELSE 'new'
    END AS shopper_kind
FROM scored_backlog LEFT JOIN history USING (user_id)
