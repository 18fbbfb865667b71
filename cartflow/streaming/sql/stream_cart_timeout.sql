SELECT shard, msg_offset, user_id, product_id, event_ts AS cart_at, exact_price::DOUBLE AS price
FROM topic_events AS cart
WHERE event_type = 'cart' AND user_id <> '' AND product_id <> ''
    AND event_ts + INTERVAL 40 MINUTE < (SELECT max(event_ts) FROM topic_events)
    AND NOT EXISTS (
        SELECT 1
        FROM topic_events AS bought
        WHERE bought.event_type = 'purchase'
            AND bought.user_id = cart.user_id
            AND bought.product_id = cart.product_id
            AND bought.event_ts BETWEEN cart.event_ts AND cart.event_ts + INTERVAL 30 MINUTE
    )
