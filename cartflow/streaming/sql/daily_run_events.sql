-- Every message with the cutoff of the daily run that reads it.
WITH messages AS (
    SELECT *, appended_at::DATE AS run_day FROM typed_clicks WHERE origin = 'topic'
),
runs AS (
    SELECT
        run_day,
        max(max(event_ts)) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTE AS cutoff
    FROM messages
    GROUP BY run_day
)
SELECT *, coalesce(window_end <= cutoff, false) AS is_dropped
FROM messages JOIN runs USING (run_day)
