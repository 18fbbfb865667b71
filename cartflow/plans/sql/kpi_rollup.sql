WITH carts AS (
    SELECT *, window_start::DATE AS day, date_trunc('week', window_start)::DATE AS week
    FROM archived_carts
)
SELECT
    CASE WHEN grouping(day) = 0 THEN 'day' WHEN grouping(week) = 0 THEN 'week' ELSE 'all' END
        AS grain,
    coalesce(day, week) AS period_start,
    count(*) AS abandoned_carts,
    count(DISTINCT nullif(user_id, '')) AS users,
    coalesce(sum(total_cart_value), 0) AS revenue_at_risk,
    coalesce(sum(total_cart_value) FILTER (segment = 'hot'), 0) AS recoverable_revenue,
    count(*) FILTER (is_vip) AS vip_carts,
    coalesce(sum(total_cart_value) FILTER (is_vip), 0) AS vip_value
FROM carts
GROUP BY GROUPING SETS ((day), (week), ())
HAVING grain = 'all' OR period_start IS NOT NULL
