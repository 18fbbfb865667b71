WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word_rows AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM word_rows
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM phrases
    QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeat_words
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM repeated)
    GROUP BY doc_id
),
lines AS (
    SELECT
        doc_id,
        line,
        regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
        greatest(2, length(line) / 30) AS riddled,
        len(list_filter(regexp_split_to_array(line, '[\x20\x09-\x0D]')[2:],
            lambda part: part IN ('|', '>', '»', '›', '•', '·'))) >= riddled AS is_menu,
        length(line) <= 200 AND regexp_matches(line,
            '(?i)accept cookies|all rights reserved|click here|cookie policy|enable javascript'
            || '|lorem ipsum|privacy policy|sign up for our newsletter|skip to content'
            || '|terms of service|terms of use|uses cookies') AS is_stock,
        regexp_matches(line, '[.!?…।؟]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]') AS has_sentence,
        len(regexp_extract_all(line, '[!?#*$%&<>=~^]{2,}')) >= riddled AS is_noisy,
        has_word AND (is_menu OR is_stock OR NOT has_sentence OR is_noisy) AS is_lost
    FROM (SELECT doc_id, unnest(string_split(whole, chr(10))) AS line FROM texts)
),
cleaning AS (
    SELECT
        doc_id,
        count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (is_lost) AS n_lost_lines,
        coalesce(sum(length(line)) FILTER (is_lost), 0)::BIGINT AS lost_chars,
        sum(length(line)) AS line_chars
    FROM lines
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * lost_chars <= 30 * line_chars AS kept,
    n_lost_lines,
    lost_chars
FROM texts JOIN cleaning USING (doc_id) LEFT JOIN covered USING (doc_id)
