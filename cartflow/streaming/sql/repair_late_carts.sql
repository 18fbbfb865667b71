SELECT
    coalesce(truth.window_start, streamed.window_start) AS window_start,
    coalesce(truth.user_id, streamed.user_id) AS user_id,
    coalesce(truth.user_session, streamed.user_session) AS user_session,
    CASE
        WHEN streamed.window_start IS NULL THEN 'insert'
        WHEN truth.window_start IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    truth.cart_count,
    truth.view_count,
    truth.total_cart_value,
    truth.propensity_score,
    streamed.propensity_score AS old_score
FROM scored_backlog AS truth
FULL JOIN scorer_crash_recovery AS streamed
    ON truth.window_start = streamed.window_start
    AND truth.user_id IS NOT DISTINCT FROM streamed.user_id
    AND truth.user_session IS NOT DISTINCT FROM streamed.user_session
WHERE truth.cart_count IS DISTINCT FROM streamed.cart_count
    OR truth.view_count IS DISTINCT FROM streamed.view_count
    OR truth.total_cart_value IS DISTINCT FROM streamed.total_cart_value
    OR truth.propensity_score IS DISTINCT FROM streamed.propensity_score
