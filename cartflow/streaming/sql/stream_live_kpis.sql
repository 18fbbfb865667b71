SELECT
    coalesce(segment, 'none') AS segment,
    count(*) AS carts,
    coalesce(sum(total_cart_value), 0) AS cart_value,
    count(*) FILTER (is_vip) AS vip_carts,
    coalesce(sum(total_cart_value) FILTER (is_vip), 0) AS vip_value,
    max(processed_at) AS last_processed_at
FROM exported_carts
GROUP BY 1
