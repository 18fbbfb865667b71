-- The rows of the export files, with segment, VIP standing and whether the snapshot takes them.
SELECT *, total_cart_value >= 500 AND propensity_score >= 75 AS is_vip
FROM read_export_folder
JOIN export_file_inventory USING (file_name)
LEFT JOIN score_segments USING (propensity_score)
