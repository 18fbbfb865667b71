SELECT window_start, window_end, user_id, user_session, cart_count, view_count, purchase_count,
    raw_value AS total_cart_value
FROM scored_windows
WHERE feed = 'history'
