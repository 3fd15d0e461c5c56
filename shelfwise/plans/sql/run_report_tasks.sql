-- The number of rows behind each of the eight reports.
WITH used (tasks, rows_used) AS (
    SELECT ['product_ratings_report', 'flatten_catalog_report', 'also_viewed_report', 'impute_report'], count(*)
    FROM products
    UNION ALL
    SELECT ['title_embedding_report'], count(*) FROM products_processed
    UNION ALL
    SELECT ['category_encoding_report'], count(category) FROM products_processed
    UNION ALL
    SELECT ['rating_tree_report', 'tree_depth_search'], count(*)
    FROM rating_train
    WHERE isfinite(overall) AND len(features) = 12 AND len(list_filter(features, lambda x: isfinite(x))) = 12
)
SELECT unnest(tasks) AS task, 1 AS reports_saved, rows_used
FROM used
