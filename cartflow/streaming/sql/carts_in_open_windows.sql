SELECT window_start, user_id, user_session, cart_count, view_count, total_cart_value,
    propensity_score
FROM scored_windows
WHERE feed = 'backlog' AND is_abandoned AND NOT is_closed
