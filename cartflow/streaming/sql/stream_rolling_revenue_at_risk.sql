WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, window_start) - to_minutes(unnest([0, 15, 30, 45]))
            AS period_start
    FROM closed_carts
    WHERE feed = 'backlog'
)
SELECT
    period_start,
    period_start + INTERVAL 60 MINUTE AS period_end,
    count(*) AS abandoned_carts,
    coalesce(sum(total_cart_value), 0) AS revenue_at_risk,
    coalesce(sum(total_cart_value) FILTER (propensity_score > 75), 0) AS recoverable_revenue,
    count(*) FILTER (is_vip) AS vip_carts
FROM placed
WHERE period_start + INTERVAL 70 MINUTE <= (SELECT max(event_ts) FROM topic_events)
GROUP BY period_start
