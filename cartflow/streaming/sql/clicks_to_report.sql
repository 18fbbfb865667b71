WITH events AS (
    SELECT
        *,
        make_timestamp(epoch_us(try_cast(
            regexp_replace(event_time, '(:\d\d:\d\d(?:\.\d+)?)( UTC)?$', '\1Z') AS TIMESTAMPTZ
        ))) AS event_ts
    FROM ingest_clicks_to_topic
),
carts AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
        count(*) FILTER (event_type = 'cart') AS cart_count,
        count(*) FILTER (event_type = 'view') AS view_count,
        sum(CASE WHEN event_type = 'cart' THEN try_cast(price AS FLOAT)::DOUBLE ELSE 0 END)
            AS value,
        round(value, 2) AS cents,
        least(99, 40
            + CASE WHEN value >= 1000 THEN 35 WHEN value >= 500 THEN 15 ELSE 0 END
            + CASE WHEN cart_count > 1 THEN 15 ELSE 0 END
            + CASE WHEN view_count > 20 THEN -10 WHEN view_count >= 5 THEN 10 ELSE 0 END)
            AS propensity_score
    FROM events
    GROUP BY window_start, user_id, user_session
    HAVING cart_count > 0
        AND count(*) FILTER (event_type = 'purchase') = 0
        AND window_start + INTERVAL 15 MINUTE <= (SELECT max(event_ts) FROM events)
)
SELECT
    segment,
    count(window_start) AS carts,
    coalesce(sum(cents), 0) AS cart_value,
    count(*) FILTER (cents >= 500 AND propensity_score >= 75) AS vip_carts,
    coalesce(sum(cents) FILTER (cents >= 500 AND propensity_score >= 75), 0) AS vip_value
FROM score_segments LEFT JOIN carts USING (propensity_score)
GROUP BY segment
