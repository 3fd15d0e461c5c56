-- Null and NaN values per column.
WITH present AS (
    SELECT 'reviews' AS table_name, * FROM (
        UNPIVOT (
            SELECT count(*) AS total_rows, count(COLUMNS(*))
            FROM (SELECT * REPLACE (CASE WHEN NOT isnan(overall) THEN overall END AS overall) FROM reviews)
        )
        ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE present_rows
    )
    UNION ALL
    SELECT 'products', * FROM (
        UNPIVOT (
            SELECT count(*) AS total_rows, count(COLUMNS(*))
            FROM (SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM products)
        )
        ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE present_rows
    )
)
SELECT
    table_name,
    column_name,
    total_rows,
    total_rows - present_rows AS missing_rows,
    100 * missing_rows / nullif(total_rows, 0) AS missing_percent
FROM present
