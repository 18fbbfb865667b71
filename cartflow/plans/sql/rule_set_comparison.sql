SELECT rule_id, figures.*
FROM rule_sets, LATERAL (
    WITH scored AS (
        SELECT
            total_cart_value,
            base_points
                + CASE WHEN raw_value >= high_value THEN high_points
                    WHEN raw_value >= mid_value THEN mid_points ELSE 0 END
                + CASE WHEN cart_count > 1 THEN multi_cart_points ELSE 0 END
                + CASE WHEN view_count > views_high THEN excess_points
                    WHEN view_count >= views_low THEN engaged_points ELSE 0 END AS total,
            CASE WHEN total > score_cap THEN score_cap ELSE greatest(total, score_floor) END
                AS score,
            total > score_cap AS is_capped,
            total <= score_cap AND total < score_floor AS is_floored
        FROM history_carts
    )
    SELECT
        count(*) AS carts,
        avg(score) AS mean_score,
        count(*) FILTER (is_capped) AS capped_carts,
        count(*) FILTER (is_floored) AS floored_carts,
        count(*) FILTER (score BETWEEN 76 AND 100) AS hot_carts,
        coalesce(sum(total_cart_value) FILTER (score BETWEEN 76 AND 100), 0) AS recoverable_revenue,
        count(*) FILTER (total_cart_value >= 500 AND score >= 75) AS vip_carts
    FROM scored
) AS figures
