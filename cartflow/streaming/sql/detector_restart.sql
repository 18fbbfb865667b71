WITH runs AS (
    SELECT run_day, max(event_ts) - INTERVAL 10 MINUTE AS closes_up_to
    FROM daily_run_events
    GROUP BY run_day
)
SELECT
    window_start, window_end, user_id, user_session, cart_count,
    (SELECT min(run_day) FROM runs WHERE closes_up_to >= window_end) AS run_day
FROM closed_carts
WHERE feed = 'daily'
