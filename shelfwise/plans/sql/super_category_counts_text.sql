-- Product records per top-level category, cut from the unparsed cell.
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
)
SELECT
    split_part(cells[5], ', ', 1).trim('[').trim(']').trim('''').trim('"').replace('\', '') AS category,
    count(*) AS product_count
FROM records
WHERE cells[5] IS NOT NULL
GROUP BY category
