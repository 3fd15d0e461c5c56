-- The last delivered record of every product, and how many it has had.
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
    FROM product_csv, markers
    WHERE csv_text <> 'asin,title,brand,price,categories,sales_rank,related'
      AND regexp_full_match(',' || csv_text, '(,("(?:[^"]|"")*"|[^,"\r\n]*)){7}')
),
listings AS (
    SELECT
        cells[1] AS asin,
        record_id,
        cells[2] AS title,
        cells[3] AS brand,
        CASE WHEN regexp_full_match(cells[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(cells[4] AS DOUBLE))
            THEN try_cast(cells[4] AS DOUBLE) END AS price
    FROM records
)
SELECT *, count(*) OVER (PARTITION BY asin) AS versions
FROM listings
WHERE asin IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY asin)
