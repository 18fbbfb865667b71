WITH items AS (
    SELECT
        user_session,
        product_id,
        count(*) OVER (PARTITION BY product_id) AS own_baskets
    FROM click_log
    WHERE event_type = 'cart' AND user_session <> '' AND product_id <> ''
    GROUP BY user_session, product_id
),
buyers AS (
    SELECT DISTINCT user_session, true AS buys FROM click_log WHERE event_type = 'purchase'
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS baskets,
    count(*) - count(buys) AS abandoned_baskets,
    count(*) * (SELECT count(DISTINCT user_session) FROM items) / (a.own_baskets * b.own_baskets)
        AS lift
FROM items AS a JOIN items AS b USING (user_session) LEFT JOIN buyers USING (user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own_baskets, b.own_baskets
HAVING count(*) >= 2
