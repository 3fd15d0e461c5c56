-- Summary statistics of the reviewer profiles in the raw review records.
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
        cells[1] AS reviewer_id,
        cells[2] AS asin,
        CASE WHEN regexp_full_match(cells[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cells[3] AS DOUBLE))
            THEN try_cast(cells[3] AS DOUBLE) END AS overall,
        cells[4] AS helpful,
        CASE WHEN regexp_full_match(cells[5], '[+-]?[0-9]{1,18}') THEN cells[5]::BIGINT END AS unix_review_time
    FROM records
),
parsed AS (
    SELECT
        *,
        CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
            THEN year(make_timestamp(unix_review_time * 1000000))::INTEGER END AS review_year,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 1) AS BIGINT) AS helpful_votes,
        try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), ([0-9]{1,9})\]$', 2) AS BIGINT) AS total_votes
    FROM typed
),
profiles AS (
    SELECT
        reviewer_id,
        count(asin) AS number_products_rated,
        avg(overall) FILTER (isfinite(overall)) AS avg_ratings,
        min(review_year) AS reviewing_since,
        coalesce(sum(helpful_votes), 0)::BIGINT AS helpful_votes,
        coalesce(sum(total_votes), 0)::BIGINT AS total_votes
    FROM parsed
    WHERE reviewer_id IS NOT NULL
    GROUP BY reviewer_id
),
numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (reviewer_id))::DOUBLE FROM profiles)
    ON COLUMNS(*) INTO NAME metric VALUE number
)
SELECT
    metric,
    count(number) AS count,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max
FROM unnest(['number_products_rated', 'avg_ratings', 'reviewing_since', 'helpful_votes', 'total_votes'])
    AS metrics (metric)
LEFT JOIN numbers USING (metric)
GROUP BY metric
