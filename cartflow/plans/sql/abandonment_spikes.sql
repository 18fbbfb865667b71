WITH hours AS (
    SELECT
        date_trunc('hour', window_start) AS hour_start,
        count(*) AS cart_groups,
        count(*) FILTER (purchase_count = 0) AS abandoned_carts
    FROM cart_window_features
    WHERE cart_count > 0
    GROUP BY hour_start
)
SELECT
    *,
    sum(abandoned_carts) OVER week / sum(cart_groups) OVER week AS baseline_rate,
    CASE WHEN baseline_rate > 0 AND baseline_rate < 1 THEN
        (abandoned_carts - cart_groups * baseline_rate)
            / sqrt(cart_groups * baseline_rate * (1 - baseline_rate))
    END AS z_score,
    coalesce(z_score >= 3, false) AS is_spike
FROM hours
WINDOW week AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
