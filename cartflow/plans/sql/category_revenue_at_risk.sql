WITH placed AS (
    SELECT *, unnest(range(len(string_split(category, '.')) + 1))::INTEGER AS depth
    FROM cart_additions
)
SELECT
    depth,
    coalesce(array_to_string(string_split(category, '.')[1:depth], '.'), '') AS category_path,
    count(*) AS cart_events,
    count(*) FILTER (is_abandoned) AS abandoned_events,
    abandoned_events / cart_events AS abandonment_rate,
    coalesce(sum(exact_price) FILTER (is_abandoned), 0)::DOUBLE AS abandoned_value
FROM placed
GROUP BY depth, category_path
