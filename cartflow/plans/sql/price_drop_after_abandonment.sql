WITH left_behind AS (
    SELECT window_start, window_end, user_id, user_session, product_id,
        min(exact_price) AS cart_price
    FROM cart_additions
    WHERE is_abandoned AND product_id <> '' AND exact_price > 0
    GROUP BY ALL
)
SELECT
    cart.window_start,
    cart.user_id,
    cart.user_session,
    product_id,
    cart_price::DOUBLE AS cart_price,
    min(event_ts) AS dropped_at,
    first(exact_price ORDER BY event_ts, exact_price)::DOUBLE AS new_price
FROM left_behind AS cart JOIN history_events USING (product_id)
WHERE event_ts >= cart.window_end AND event_ts < cart.window_end + INTERVAL 72 HOUR
    AND exact_price > 0 AND exact_price <= cart.cart_price::DECIMAL(24, 2) * 0.9
GROUP BY ALL
