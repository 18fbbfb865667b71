WITH records AS (
    SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS place
    FROM csv_lines
    WHERE folder = 'clicks' AND NOT is_header AND line_text <> ''
),
capped AS (
    SELECT *, unnest([1000, 1000000, 0])::BIGINT AS row_cap FROM records
)
SELECT
    row_cap,
    file_name,
    count(*) FILTER (row_cap = 0 OR place <= row_cap) AS admitted,
    max(line_no) FILTER (row_cap = 0 OR place <= row_cap) AS last_line_no,
    count(*) - admitted AS left_out
FROM capped
GROUP BY row_cap, file_name
HAVING admitted > 0
