-- Every message with its payload's fields as text.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM topic_messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
    FROM texts
)
SELECT
    shard,
    msg_offset,
    make_timestamp(epoch_us(appended_at)) AS appended_at,
    octet_length(payload) AS payload_bytes,
    object IS NOT NULL AS is_object,
    json_extract_string(object, '$.event_time') AS event_time,
    json_extract_string(object, '$.event_type') AS event_type,
    json_extract_string(object, '$.product_id') AS product_id,
    json_extract_string(object, '$.category_code') AS category_code,
    json_extract_string(object, '$.user_id') AS user_id,
    json_extract_string(object, '$.user_session') AS user_session,
    json_extract_string(object, '$.price') AS price
FROM objects
