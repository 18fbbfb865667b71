WITH versions AS (
    SELECT *, true AS is_archived FROM archived_carts
    UNION ALL BY NAME
    SELECT *, false AS is_archived FROM read_export_folder
),
dated AS (
    SELECT * REPLACE (nullif(user_id, '') AS user_id, nullif(user_session, '') AS user_session)
    FROM versions
    WHERE window_start IS NOT NULL
)
SELECT
    window_start, user_id, user_session, cart_count, view_count, total_cart_value, propensity_score,
    processed_at,
    CASE
        WHEN is_archived THEN 'kept'
        WHEN bool_or(is_archived) OVER cart THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM dated
WINDOW cart AS (PARTITION BY window_start, user_id, user_session)
QUALIFY row_number() OVER (
    cart ORDER BY processed_at DESC NULLS LAST, view_count DESC NULLS LAST,
        cart_count DESC NULLS LAST, total_cart_value DESC NULLS LAST,
        propensity_score DESC NULLS LAST, is_archived DESC
) = 1
