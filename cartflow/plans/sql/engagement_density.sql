SELECT
    view_count,
    (floor(total_cart_value / 100) * 100)::BIGINT AS value_from,
    count(*) AS carts,
    coalesce(sum(cart_count), 0)::BIGINT AS cart_events,
    avg(propensity_score) AS mean_score,
    count(*) FILTER (segment = 'hot') / count(*) AS hot_share
FROM archived_carts
WHERE view_count IS NOT NULL AND total_cart_value IS NOT NULL
GROUP BY view_count, value_from
