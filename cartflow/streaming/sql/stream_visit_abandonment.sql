WITH gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS gap
    FROM topic_events
    WHERE user_id <> ''
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_ts)
            AS visit
    FROM gaps
)
SELECT
    user_id,
    min(event_ts) AS visit_start,
    max(event_ts) AS last_event_at,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'view') AS view_count,
    coalesce(sum(exact_price) FILTER (event_type = 'cart'), 0)::DOUBLE AS cart_value
FROM numbered
GROUP BY user_id, visit
HAVING cart_count > 0
    AND count(*) FILTER (event_type = 'purchase') = 0
    AND last_event_at + INTERVAL 40 MINUTE <= (SELECT max(event_ts) FROM topic_events)
