-- The archive, with each row's segment and VIP standing.
WITH carts AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(window_start)) AS window_start,
        make_timestamp(epoch_us(processed_at)) AS processed_at,
        CASE WHEN isfinite(total_cart_value) THEN total_cart_value END AS total_cart_value
    )
    FROM scored_archive
)
SELECT
    carts.*,
    segment,
    total_cart_value >= 500 AND propensity_score >= 75 AS is_vip
FROM carts LEFT JOIN score_segments USING (propensity_score)
