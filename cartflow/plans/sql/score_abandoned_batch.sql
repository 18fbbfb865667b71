SELECT window_start, user_id, user_session, cart_count, view_count, total_cart_value,
    propensity_score
FROM history_carts
