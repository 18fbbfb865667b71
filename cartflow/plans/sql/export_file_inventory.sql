WITH files AS (
    SELECT
        file_name,
        count(*) - 1 AS records,
        bool_or(NOT is_header AND (len(cells) > len(header)
            OR (len(line_text) - len(replace(line_text, '"', ''))) % 2 = 1)) AS is_malformed
    FROM csv_lines
    WHERE folder = 'exports'
    GROUP BY file_name
)
SELECT
    file_name,
    CASE
        WHEN file_text IS NULL THEN 'unreadable'
        WHEN records IS NULL THEN 'empty'
        WHEN records = 0 THEN 'header_only'
        WHEN is_malformed THEN 'malformed'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN records ELSE 0 END AS row_count,
    strlen(file_text) AS size_bytes,
    row_number() OVER (ORDER BY modified_at DESC, file_name) <= 100 AS in_snapshot
FROM export_files LEFT JOIN files USING (file_name)
