SELECT
    cells[list_position(header, 'event_time')] AS event_time,
    cells[list_position(header, 'event_type')] AS event_type,
    cells[list_position(header, 'product_id')] AS product_id,
    cells[list_position(header, 'category_id')] AS category_id,
    cells[list_position(header, 'category_code')] AS category_code,
    cells[list_position(header, 'brand')] AS brand,
    cells[list_position(header, 'price')] AS price,
    cells[list_position(header, 'user_id')] AS user_id,
    cells[list_position(header, 'user_session')] AS user_session,
    list_unique(header)::INTEGER AS key_count
FROM csv_lines
WHERE folder = 'clicks' AND NOT is_header AND line_text <> ''
