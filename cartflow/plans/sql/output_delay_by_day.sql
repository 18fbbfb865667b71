WITH days AS (
    SELECT
        window_start::DATE AS cart_day,
        list_sort(list(greatest(0, epoch(processed_at - window_start) - 300))) AS delays,
        max(processed_at) AS last_processed_at
    FROM archived_carts
    WHERE window_start IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY cart_day
)
SELECT
    cart_day,
    len(delays) AS carts,
    delays[(carts * 50 + 99) // 100] AS p50_seconds,
    delays[(carts * 95 + 99) // 100] AS p95_seconds,
    delays[carts] AS max_seconds,
    last_processed_at
FROM days
