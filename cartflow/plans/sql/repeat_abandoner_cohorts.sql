WITH carts AS (
    SELECT *, date_trunc('week', window_start)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM archived_carts
    WHERE window_start IS NOT NULL AND user_id <> ''
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT user_id) AS users,
    users / first(users) OVER (PARTITION BY cohort_week ORDER BY week) AS cohort_share,
    coalesce(sum(total_cart_value), 0) AS revenue_at_risk
FROM carts
GROUP BY cohort_week, week
