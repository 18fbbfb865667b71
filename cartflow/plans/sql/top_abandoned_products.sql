SELECT
    category AS category_code,
    product_id,
    (row_number() OVER (
        PARTITION BY category ORDER BY coalesce(sum(exact_price), 0) DESC, product_id
    ))::INTEGER AS product_rank,
    count(*) AS abandoned_events,
    count(DISTINCT nullif(user_id, '')) AS users,
    coalesce(sum(exact_price), 0)::DOUBLE AS abandoned_value
FROM cart_additions
WHERE is_abandoned AND product_id <> ''
GROUP BY category, product_id
QUALIFY product_rank <= 10
