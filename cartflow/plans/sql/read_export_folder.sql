WITH lines AS (
    SELECT *, try_cast(cells[list_position(header, 'total_cart_value')] AS DOUBLE) AS amount
    FROM csv_lines
)
SELECT
    file_name,
    make_timestamp(epoch_us(try_cast(cells[list_position(header, 'window_start')] AS TIMESTAMPTZ)))
        AS window_start,
    nullif(cells[list_position(header, 'user_id')], '') AS user_id,
    nullif(cells[list_position(header, 'user_session')], '') AS user_session,
    try_cast(cells[list_position(header, 'cart_count')] AS BIGINT) AS cart_count,
    try_cast(cells[list_position(header, 'view_count')] AS BIGINT) AS view_count,
    CASE WHEN isfinite(amount) THEN amount END AS total_cart_value,
    try_cast(cells[list_position(header, 'propensity_score')] AS INTEGER) AS propensity_score,
    make_timestamp(epoch_us(try_cast(cells[list_position(header, 'processed_at')] AS TIMESTAMPTZ)))
        AS processed_at
FROM lines JOIN export_file_inventory USING (file_name)
WHERE folder = 'exports' AND status = 'ok' AND NOT is_header
