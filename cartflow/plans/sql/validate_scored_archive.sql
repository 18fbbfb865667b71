WITH carts AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, user_id, user_session) AS copies
    FROM archived_carts
),
failures AS (
    SELECT
        count(*) AS all_rows,
        unnest(['window', 'cart_count', 'view_count', 'score', 'processed_at', 'repeated_key'])
            AS check_name,
        unnest([
            count(*) FILTER (window_start IS NULL OR epoch_us(window_start) % 300000000 <> 0),
            count(*) FILTER (cart_count IS NULL OR cart_count < 1),
            count(*) FILTER (view_count IS NULL OR view_count < 0),
            count(*) FILTER (propensity_score IS NULL OR propensity_score NOT BETWEEN 5 AND 99),
            count(*) FILTER (processed_at IS NULL
                OR processed_at < window_start + INTERVAL 5 MINUTE),
            count(*) FILTER (copies > 1)
        ]) AS failed_rows
    FROM carts
)
SELECT check_name, failed_rows, failed_rows / nullif(all_rows, 0) AS failed_share FROM failures
