SELECT * EXCLUDE (segment, is_vip) FROM archived_carts
UNION ALL BY NAME
SELECT * FROM read_export_folder
