SELECT user_id, product_id, event_ts AS carted_at, exact_price::DOUBLE AS price
FROM topic_events
WHERE user_id <> '' AND product_id <> '' AND event_type IN ('cart', 'remove_from_cart', 'purchase')
QUALIFY event_type = 'cart' AND row_number() OVER (
    PARTITION BY user_id, product_id
    ORDER BY event_ts DESC, event_type = 'cart', exact_price DESC NULLS LAST
) = 1
