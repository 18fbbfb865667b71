WITH events AS (
    SELECT
        event_type,
        window_end,
        max(event_ts) OVER (
            ORDER BY epoch_us(appended_at) // 5000000
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock,
        unnest([0, 1, 10, 60, 360, 1440]) AS allowance_minutes
    FROM topic_events
),
judged AS (
    SELECT *, window_end + to_minutes(allowance_minutes) <= clock AS is_lost FROM events
)
SELECT
    allowance_minutes,
    count(window_end) AS events,
    count(*) FILTER (is_lost) AS lost_events,
    count(*) FILTER (is_lost AND event_type = 'cart') AS lost_carts,
    count(*) FILTER (is_lost AND event_type = 'purchase') AS lost_purchases,
    lost_events / nullif(count(window_end), 0) AS lost_share
FROM (VALUES (0), (1), (10), (60), (360), (1440)) AS allowances (allowance_minutes)
LEFT JOIN judged USING (allowance_minutes)
GROUP BY allowance_minutes
