WITH periods AS (
    SELECT
        modified_at,
        make_timestamp(epoch_us(modified_at)) AS period_start,
        lead(period_start, 1, TIMESTAMP '2025-03-03 03:00:00') OVER (ORDER BY modified_at)
            AS period_end
    FROM (SELECT DISTINCT modified_at FROM export_files)
    WHERE period_start <= TIMESTAMP '2025-03-03 03:00:00'
),
snapshots AS (
    SELECT period_start, period_end, file_name
    FROM periods JOIN export_files ON export_files.modified_at <= periods.modified_at
    QUALIFY row_number()
        OVER (PARTITION BY period_start ORDER BY export_files.modified_at DESC, file_name) <= 100
)
SELECT
    period_start,
    period_end,
    count(carts.file_name) AS abandoned_carts,
    max(processed_at) AS last_processed_at,
    epoch(greatest(period_start, last_processed_at) - last_processed_at) AS start_latency_seconds,
    epoch(greatest(period_end, last_processed_at) - last_processed_at) AS end_latency_seconds
FROM snapshots LEFT JOIN read_export_folder AS carts ON carts.file_name = snapshots.file_name
GROUP BY period_start, period_end
