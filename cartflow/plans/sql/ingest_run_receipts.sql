WITH records AS (
    SELECT
        file_name,
        cells[list_position(header, 'event_type')] = 'cart' AS is_cart,
        CASE WHEN 2 * row_number() OVER (ORDER BY file_name, line_no) <= count(*) OVER () + 1
            THEN 1 ELSE 2 END AS sent_in
    FROM csv_lines
    WHERE folder = 'clicks' AND NOT is_header AND line_text <> ''
),
counted AS (
    SELECT
        run_no,
        file_name,
        count(*) FILTER (sent_in = run_no) AS published,
        count(*) FILTER (sent_in < run_no) AS already_sent,
        count(*) FILTER (sent_in > run_no) AS left_out,
        count(*) FILTER (sent_in <= run_no AND is_cart) AS carts
    FROM (SELECT DISTINCT file_name, unnest([1, 2, 3]) AS run_no FROM click_lines)
    LEFT JOIN records USING (file_name)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (carts),
    sum(left_out) OVER run > 0 AS stopped_by_cap,
    (sum(published + already_sent) OVER run)::BIGINT AS messages_in_topic,
    (sum(carts) OVER run)::BIGINT AS carts_in_topic
FROM counted
WINDOW run AS (PARTITION BY run_no)
