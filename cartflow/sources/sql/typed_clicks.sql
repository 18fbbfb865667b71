-- History and topic with typed times and prices. All timestamps are UTC without a zone.
WITH clicks AS (
    SELECT 'history' AS origin, * FROM click_log
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * FROM message_fields
),
zoned AS (
    SELECT *, regexp_replace(event_time, '(:\d\d:\d\d(?:\.\d+)?)( UTC)?$', '\1Z') AS zoned_time
    FROM clicks
)
SELECT
    *,
    make_timestamp(epoch_us(try_cast(zoned_time AS TIMESTAMPTZ))) AS event_ts,
    time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    try_cast(price AS FLOAT) AS float_price,
    try_cast(price AS DECIMAL(38, 2)) AS exact_price
FROM zoned
