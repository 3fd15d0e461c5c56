-- What became of the records of every review file.
WITH markers AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing_markers
),
records AS (
    SELECT
        *,
        regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,"\r\n]*)', 1)
            .list_transform(lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END)
            .list_transform(lambda c: CASE WHEN NOT list_contains(missing_markers, c) THEN c END) AS cells
    FROM review_csv, markers
    WHERE csv_text <> 'reviewer_id,asin,overall,helpful,unix_review_time'
      AND regexp_full_match(',' || csv_text, '(,("(?:[^"]|"")*"|[^,"\r\n]*)){5}')
),
loaded AS (
    SELECT
        record_id,
        NOT (regexp_full_match(cells[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cells[3] AS DOUBLE)))
            OR NOT regexp_full_match(cells[4], '\[[0-9]{1,9}, [0-9]{1,9}\]')
            OR NOT regexp_full_match(cells[5], '[+-]?[0-9]{1,18}') AS damaged
    FROM records
)
SELECT
    file_name,
    count(*) FILTER (csv_text IN ('', 'reviewer_id,asin,overall,helpful,unix_review_time')) AS skipped_records,
    count(*) - skipped_records - count(loaded.record_id) AS malformed_records,
    count(loaded.record_id) AS loaded_records,
    count(*) FILTER (damaged) AS damaged_records
FROM review_csv
LEFT JOIN loaded ON loaded.record_id = review_csv.record_id
GROUP BY file_name
