SELECT window_start, window_end, user_id, user_session, cart_count
FROM closed_carts
WHERE feed = 'backlog'
