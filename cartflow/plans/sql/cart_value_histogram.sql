WITH amounts AS (
    SELECT (total_cart_value::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM archived_carts
    WHERE total_cart_value IS NOT NULL
),
ranged AS (
    SELECT cents, min(cents) OVER () AS low, max(cents) OVER () - low AS span FROM amounts
)
SELECT
    (CASE WHEN span = 0 THEN 1 ELSE least(50, 1 + 50 * (cents - low) // span) END)::INTEGER AS bin,
    (low + (bin - 1) * span / 50) / 100 AS lo,
    (low + bin * span / 50) / 100 AS hi,
    count(*) AS carts
FROM ranged
GROUP BY bin, low, span
