-- What the scorer writes, apart from the time at which it does so.
SELECT window_start, user_id, user_session, cart_count, view_count, total_cart_value,
    propensity_score
FROM closed_carts
WHERE feed = 'backlog'
