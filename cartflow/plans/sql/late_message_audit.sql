SELECT
    run_day,
    count(*) AS messages,
    count(*) - count(event_ts) AS unreadable,
    cutoff,
    count(*) FILTER (is_dropped) AS dropped,
    count(*) FILTER (is_dropped AND event_type = 'cart') AS dropped_carts,
    count(*) FILTER (is_dropped AND event_type = 'purchase') AS dropped_purchases,
    count(*) FILTER (event_ts < cutoff AND NOT is_dropped) AS late_but_kept
FROM daily_run_events
GROUP BY run_day, cutoff
