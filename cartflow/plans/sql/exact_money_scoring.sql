SELECT
    window_start,
    user_id,
    user_session,
    exact_value::DECIMAL(18, 2) AS exact_value,
    propensity_score AS float_score,
    least(99, count_points
        + CASE WHEN exact_value >= 1000 THEN 35 WHEN exact_value >= 500 THEN 15 ELSE 0 END)
        AS exact_score,
    (float_score > 50) <> (exact_score > 50) OR (float_score > 75) <> (exact_score > 75)
        AS segment_changed
FROM history_carts
WHERE float_score <> exact_score
