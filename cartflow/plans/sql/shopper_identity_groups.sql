WITH RECURSIVE logins AS (
    SELECT DISTINCT user_id, nullif(user_session, '') AS user_session
    FROM click_log
    WHERE user_id <> ''
),
reached (user_id, other) AS (
    SELECT user_id, user_id FROM logins
    UNION
    SELECT reached.user_id, there.user_id
    FROM reached
    JOIN logins AS here ON here.user_id = reached.other
    JOIN logins AS there ON there.user_session = here.user_session
),
users AS (
    SELECT
        user_id,
        min(other) AS group_id,
        (SELECT count(*) FROM history_carts WHERE history_carts.user_id = reached.user_id) AS carts
    FROM reached
    GROUP BY user_id
)
SELECT
    user_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(carts) OVER (PARTITION BY group_id))::BIGINT AS group_abandoned_carts
FROM users
