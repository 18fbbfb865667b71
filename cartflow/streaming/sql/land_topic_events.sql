SELECT
    shard,
    msg_offset,
    CASE WHEN NOT is_object THEN 'bad_payload' WHEN event_ts IS NULL THEN 'bad_time' ELSE 'ok' END
        AS status,
    event_ts, event_type, product_id, category_code, user_id, user_session,
    float_price AS price
FROM typed_clicks
WHERE origin = 'topic'
