WITH carts AS (
    SELECT
        *,
        least(99, 40
            + CASE WHEN total_cart_value >= 1000 THEN 35
                WHEN total_cart_value >= 500 THEN 15 ELSE 0 END
            + CASE WHEN cart_count > 1 THEN 15 ELSE 0 END
            + CASE WHEN view_count > 20 THEN -10 WHEN view_count >= 5 THEN 10 ELSE 0 END
        ) AS new_score
    FROM archived_carts
)
SELECT
    coalesce(carts.segment, 'none') AS old_segment,
    new_score,
    renewed.segment AS new_segment,
    count(*) AS carts,
    count(*) FILTER (carts.propensity_score IS DISTINCT FROM new_score) AS changed_carts,
    coalesce(sum(total_cart_value), 0) AS cart_value
FROM carts JOIN score_segments AS renewed ON renewed.propensity_score = new_score
GROUP BY ALL
