WITH events AS (
    SELECT *, unnest([1, 5, 15, 30, 60]) AS window_minutes FROM history_events
),
carts AS (
    SELECT
        window_minutes,
        count(*) FILTER (event_type = 'purchase') = 0 AS is_abandoned,
        sum(exact_price) FILTER (event_type = 'cart') AS value
    FROM events
    GROUP BY window_minutes, time_bucket(to_minutes(window_minutes), event_ts), user_id,
        user_session
    HAVING count(*) FILTER (event_type = 'cart') > 0
)
SELECT
    window_minutes,
    count(is_abandoned) AS cart_groups,
    count(*) FILTER (is_abandoned) AS abandoned_carts,
    abandoned_carts / nullif(cart_groups, 0) AS abandonment_rate,
    coalesce(sum(value) FILTER (is_abandoned), 0)::DOUBLE AS abandoned_value
FROM (VALUES (1), (5), (15), (30), (60)) AS lengths (window_minutes)
LEFT JOIN carts USING (window_minutes)
GROUP BY window_minutes
