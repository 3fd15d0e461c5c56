-- The well-formed review records, with null for every missing or unreadable cell.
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
typed AS (
    SELECT
        record_id,
        cells[1] AS reviewer_id,
        cells[2] AS asin,
        CASE WHEN regexp_full_match(cells[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cells[3] AS DOUBLE))
            THEN try_cast(cells[3] AS DOUBLE) END AS overall,
        cells[4] AS helpful,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 1) AS BIGINT) AS helpful_votes,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 2) AS BIGINT) AS total_votes,
        CASE WHEN regexp_full_match(cells[5], '[+-]?[0-9]{1,18}') THEN cells[5]::BIGINT END AS unix_review_time
    FROM records
)
SELECT * EXCLUDE (helpful) FROM typed
