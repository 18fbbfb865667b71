WITH judged AS (
    SELECT *, count(*) FILTER (event_type = 'purchase')
        OVER (PARTITION BY window_start, user_id, user_session) = 0 AS is_abandoned
    FROM history_events
),
instants AS (
    SELECT
        product_id,
        event_ts,
        min(exact_price) AS lowest,
        count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'cart') AS carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(*) FILTER (event_type = 'cart' AND is_abandoned) AS abandoned_events
    FROM judged
    WHERE product_id <> '' AND exact_price > 0
    GROUP BY ALL
),
changes AS (
    SELECT *, lowest IS DISTINCT FROM lag(lowest) OVER (PARTITION BY product_id ORDER BY event_ts)
        AS is_change
    FROM instants
),
numbered AS (
    SELECT *, sum(is_change::INTEGER) OVER (PARTITION BY product_id ORDER BY event_ts) AS period
    FROM changes
)
SELECT
    product_id,
    min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY product_id ORDER BY period) AS valid_to,
    lowest::DOUBLE AS price,
    sum(views)::BIGINT AS views,
    sum(carts)::BIGINT AS carts,
    sum(purchases)::BIGINT AS purchases,
    sum(abandoned_events)::BIGINT AS abandoned_events
FROM numbered
GROUP BY product_id, period, lowest
