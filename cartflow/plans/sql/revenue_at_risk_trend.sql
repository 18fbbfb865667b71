WITH hours AS (
    SELECT DISTINCT date_trunc('day', window_start) + to_hours(unnest(range(24))) AS hour_start
    FROM archived_carts
    WHERE window_start IS NOT NULL
),
totals AS (
    SELECT hour_start, count(window_start) AS carts,
        coalesce(sum(total_cart_value), 0) AS revenue_at_risk
    FROM hours LEFT JOIN archived_carts ON date_trunc('hour', window_start) = hour_start
    GROUP BY hour_start
)
SELECT
    this.*,
    sum(this.revenue_at_risk) OVER (ORDER BY this.hour_start RANGE INTERVAL 23 HOUR PRECEDING)
        AS trailing_24h,
    earlier.revenue_at_risk AS week_earlier,
    sum(this.revenue_at_risk) OVER (ORDER BY this.hour_start) AS running_total
FROM totals AS this
LEFT JOIN totals AS earlier ON earlier.hour_start = this.hour_start - INTERVAL 168 HOUR
