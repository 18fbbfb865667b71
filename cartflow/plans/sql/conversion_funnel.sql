WITH viewed AS (
    SELECT *, min(event_ts) FILTER (event_type = 'view') OVER journey AS viewed_at
    FROM history_events
    WHERE user_session <> '' AND product_id <> ''
    WINDOW journey AS (PARTITION BY user_session, product_id)
),
journeys AS (
    SELECT
        viewed_at,
        min(event_ts) FILTER (event_type = 'cart' AND event_ts >= viewed_at) AS carted_at,
        max(event_ts) FILTER (event_type = 'purchase') AS bought_at
    FROM viewed
    WHERE viewed_at IS NOT NULL
    GROUP BY user_session, product_id, viewed_at
)
SELECT
    viewed_at::DATE AS view_day,
    count(*) AS viewed,
    count(carted_at) AS carted,
    count(*) FILTER (bought_at >= carted_at) AS purchased,
    carted / count(*) AS cart_rate,
    (carted - purchased) / nullif(carted, 0) AS abandonment_rate
FROM journeys
GROUP BY view_day
