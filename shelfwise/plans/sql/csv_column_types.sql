-- The kinds of cells in every CSV column, and the type that they imply.
WITH markers AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing_markers
),
headers (source, header) AS (
    VALUES
        ('reviews', 'reviewer_id,asin,overall,helpful,unix_review_time'),
        ('products', 'asin,title,brand,price,categories,sales_rank,related')
),
columns AS (
    SELECT source, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (SELECT source, string_split(header, ',') AS names FROM headers)
),
records AS (
    SELECT
        *,
        regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,"\r\n]*)', 1)
            .list_transform(lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END)
            .list_transform(lambda c: CASE WHEN NOT list_contains(missing_markers, c) THEN c END) AS cells
    FROM (SELECT 'reviews' AS source, * FROM review_csv UNION ALL SELECT 'products', * FROM product_csv)
    JOIN headers USING (source), markers
    WHERE csv_text <> header
      AND regexp_full_match(',' || csv_text, '(,("(?:[^"]|"")*"|[^,"\r\n]*))+')
      AND len(regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,"\r\n]*)')) = len(string_split(header, ','))
),
kinds AS (
    SELECT
        source,
        column_name,
        CASE
            WHEN cells IS NULL THEN NULL
            WHEN cells[place] IS NULL THEN 'missing'
            WHEN regexp_full_match(cells[place], '[+-]?[0-9]{1,18}') THEN 'whole'
            WHEN regexp_full_match(cells[place], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cells[place] AS DOUBLE))
                THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM columns
    LEFT JOIN records USING (source)
)
SELECT
    source,
    column_name,
    count(*) FILTER (kind = 'missing') AS missing_cells,
    count(*) FILTER (kind = 'whole') AS whole_cells,
    count(*) FILTER (kind = 'decimal') AS decimal_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    CASE
        WHEN column_name = 'brand' OR text_cells > 0 OR whole_cells + decimal_cells = 0 THEN 'string'
        WHEN decimal_cells > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM kinds
GROUP BY source, column_name
