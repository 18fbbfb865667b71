WITH carts AS (
    SELECT
        segment,
        next_purchase_at < TIMESTAMP '2025-03-31' AS converts,
        (epoch_us(least(next_purchase_at, TIMESTAMP '2025-03-31')) - epoch_us(window_end))
            // 3600000000 AS hours_after,
        count(*) OVER (PARTITION BY segment ORDER BY hours_after DESC) AS at_risk
    FROM (SELECT *, window_start + INTERVAL 5 MINUTE AS window_end FROM cart_recovery)
    JOIN score_segments USING (propensity_score)
    WHERE window_end < TIMESTAMP '2025-03-31'
)
SELECT
    segment,
    hours_after,
    at_risk,
    count(*) AS conversions,
    product(1 - count(*) / at_risk) OVER (PARTITION BY segment ORDER BY hours_after) AS still_open
FROM carts
WHERE converts
GROUP BY segment, hours_after, at_risk
