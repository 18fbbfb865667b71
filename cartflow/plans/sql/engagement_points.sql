SELECT user_id, view_count, total_cart_value, propensity_score, cart_count, segment
FROM archived_carts
