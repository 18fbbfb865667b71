WITH messages AS (
    SELECT
        *,
        epoch(appended_at - event_ts) AS lag_seconds,
        count(*) OVER (PARTITION BY date_trunc('second', appended_at)) AS in_second
    FROM typed_clicks
    WHERE origin = 'topic'
)
SELECT
    date_trunc('minute', appended_at) AS minute_start,
    count(*) AS messages,
    coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes,
    max(in_second) AS peak_per_second,
    max(lag_seconds) AS max_lag_seconds,
    count(*) FILTER (lag_seconds > 600) AS delayed_messages
FROM messages
GROUP BY minute_start
