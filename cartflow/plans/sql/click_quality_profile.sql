WITH cells AS (
    SELECT
        unnest(['event_time', 'event_type', 'product_id', 'category_code', 'user_id',
            'user_session', 'price']) AS field_name,
        unnest([event_time, event_type, product_id, category_code, user_id, user_session, price])
            AS text,
        unnest([event_ts IS NULL,
            event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase'),
            false, false, false, false, float_price IS NULL]) AS is_invalid,
        origin
    FROM typed_clicks
    WHERE origin = 'history'
)
SELECT
    field_name,
    count(origin) AS total_rows,
    count(origin) - count(text) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    count(*) FILTER (text <> '' AND is_invalid) AS invalid_rows,
    count(DISTINCT nullif(text, '')) AS distinct_values,
    max(length(text))::INTEGER AS max_length
FROM (VALUES ('event_time'), ('event_type'), ('product_id'), ('category_code'), ('user_id'),
    ('user_session'), ('price')) AS fields (field_name)
LEFT JOIN cells USING (field_name)
GROUP BY field_name
