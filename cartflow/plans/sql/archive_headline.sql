SELECT
    count(*) AS abandoned_carts,
    coalesce(sum(total_cart_value), 0) AS revenue_at_risk,
    count(*) FILTER (segment = 'cold') AS cold_carts,
    count(*) FILTER (segment = 'warm') AS warm_carts,
    count(*) FILTER (segment = 'hot') AS hot_carts,
    coalesce(sum(total_cart_value) FILTER (segment = 'hot'), 0) AS recoverable_revenue,
    count(*) FILTER (is_vip) AS vip_carts,
    coalesce(sum(total_cart_value) FILTER (is_vip), 0) AS vip_value,
    epoch(greatest(TIMESTAMP '2025-03-03 03:00:00', max(processed_at)) - max(processed_at))
        AS latency_seconds
FROM archived_carts
