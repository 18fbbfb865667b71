SELECT second(processed_at)::INTEGER AS sec, count(*) AS row_count
FROM archived_carts
WHERE processed_at IS NOT NULL
GROUP BY sec
