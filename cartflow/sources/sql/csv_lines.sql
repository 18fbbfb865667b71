-- The lines of click files and the non-empty lines of export files, with their cells and header.
WITH export_lines AS (
    SELECT
        file_name,
        generate_subscripts(string_split_regex(file_text, '\r?\n'), 1) AS line_no,
        unnest(string_split_regex(file_text, '\r?\n')) AS line_text
    FROM export_files
),
lines AS (
    SELECT 'clicks' AS folder, file_name, line_no, line_text FROM click_lines
    UNION ALL
    SELECT 'exports', file_name, line_no, line_text FROM export_lines WHERE line_text <> ''
),
split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
    FROM lines
)
SELECT
    *,
    line_no = first(line_no) OVER file AS is_header,
    first(line_text) OVER file AS header_text,
    first(cells) OVER file AS header
FROM split
WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_no)
