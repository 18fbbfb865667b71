SELECT window_start, window_end, user_id, user_session, cart_count FROM history_carts
