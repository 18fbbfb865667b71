SELECT product_id, count(*) AS approx_carts, (sum(count(*)) OVER ())::BIGINT AS total_carts
FROM click_log
WHERE event_type = 'cart' AND product_id <> ''
GROUP BY product_id
QUALIFY approx_carts * 200 >= total_carts
