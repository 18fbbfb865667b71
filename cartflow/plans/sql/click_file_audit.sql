WITH lines AS (
    SELECT
        *,
        NOT is_header AND line_text <> '' AS is_record,
        ['event_time', 'event_type', 'product_id', 'category_code', 'user_id', 'user_session',
            'price'] AS declared
    FROM csv_lines
    WHERE folder = 'clicks'
)
SELECT
    file_name,
    len(header)::INTEGER AS header_columns,
    coalesce(array_to_string(list_filter(declared, lambda name: name NOT IN header), ','), '')
        AS missing_fields,
    coalesce(array_to_string(list_filter(header, lambda name: name NOT IN declared), ','), '')
        AS extra_fields,
    count(*) FILTER (NOT is_header AND line_text = '') AS blank_lines,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND len(cells) < len(header)) AS short_records,
    count(*) FILTER (is_record AND len(cells) > len(header)) AS long_records,
    count(*) FILTER (is_record AND line_text = header_text) AS repeated_headers
FROM lines
GROUP BY file_name, header, declared
