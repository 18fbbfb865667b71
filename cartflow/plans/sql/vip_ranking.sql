SELECT rank() OVER (ORDER BY total_cart_value DESC) AS value_rank, user_id, total_cart_value,
    propensity_score, cart_count
FROM archived_carts
WHERE is_vip
