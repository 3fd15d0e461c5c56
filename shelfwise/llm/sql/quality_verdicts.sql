WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
    GROUP BY doc_id
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines,
        len([word FOR word IN words IF lower(word) IN (
            'a', 'al', 'als', 'an', 'and', 'are', 'as', 'at', 'au', 'auch', 'auf', 'avec', 'be', 'by', 'como', 'con',
            'dans', 'das', 'de', 'del', 'dem', 'den', 'der', 'des', 'die', 'du', 'ein', 'eine', 'el', 'en', 'es',
            'est', 'et', 'for', 'from', 'für', 'have', 'il', 'im', 'in', 'is', 'ist', 'it', 'la', 'las', 'le', 'les',
            'lo', 'los', 'mit', 'más', 'ne', 'nicht', 'no', 'not', 'of', 'on', 'or', 'par', 'para', 'pas', 'por',
            'pour', 'que', 'qui', 'se', 'sich', 'su', 'sur', 'that', 'the', 'this', 'to', 'un', 'una', 'und', 'une',
            'von', 'was', 'with', 'y', 'zu'
        )]) AS n_stop_words
    FROM parts LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, [name FOR name IN [
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetitive' END,
        CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10 THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 100 * n_stop_words < 3 * greatest(n_words, 1) THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'mostly_bullets' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'many_ellipses' END
    ] IF name IS NOT NULL] AS failed_rules
    FROM counts
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    len(failed_rules) = 0 AS kept,
    failed_rules
FROM judged
