SELECT
    window_start,
    user_id,
    user_session,
    count(*) FILTER (event_type = 'cart') AS cart_count,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    sum(CASE WHEN event_type = 'cart' THEN float_price::DOUBLE ELSE 0 END) AS total_cart_value,
    cart_count > 0 AND purchase_count = 0 AS abandoned
FROM typed_clicks
WHERE event_ts IS NOT NULL
GROUP BY window_start, user_id, user_session
