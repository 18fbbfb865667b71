WITH items AS (
    SELECT
        user_session,
        product_id,
        list(CASE WHEN event_type = 'cart' THEN 1 ELSE -1 END
            ORDER BY event_ts, event_type <> 'cart') AS changes,
        max(event_ts) FILTER (event_type = 'cart') AS last_cart_at,
        first(exact_price ORDER BY event_ts DESC, exact_price DESC NULLS LAST)
            FILTER (event_type = 'cart') AS price
    FROM history_events
    WHERE user_session <> '' AND product_id <> ''
        AND event_type IN ('cart', 'remove_from_cart', 'purchase')
    GROUP BY user_session, product_id
)
SELECT
    user_session,
    product_id,
    list_reduce(changes, lambda held, change: greatest(0, held + change), 0)::BIGINT AS quantity,
    last_cart_at,
    (quantity * price::DECIMAL(24, 2))::DOUBLE AS left_value
FROM items
WHERE quantity > 0
