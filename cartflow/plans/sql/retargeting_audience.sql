WITH latest AS (
    SELECT *
    FROM history_carts
    WHERE user_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY window_start DESC, propensity_score DESC, user_session NULLS FIRST
    ) = 1
)
SELECT
    user_id, window_start, user_session, total_cart_value, propensity_score,
    coalesce((
        SELECT string_agg(DISTINCT product_id, ',' ORDER BY product_id)
        FROM cart_additions AS added
        WHERE added.user_id = latest.user_id
            AND added.window_start = latest.window_start
            AND added.user_session IS NOT DISTINCT FROM latest.user_session
            AND product_id <> ''
    ), '') AS product_ids
FROM latest
WHERE propensity_score > 75 AND NOT EXISTS (
    SELECT 1
    FROM history_events AS later
    WHERE later.user_id = latest.user_id AND event_type = 'purchase'
        AND event_ts >= latest.window_end
)
