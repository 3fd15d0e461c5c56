SELECT
    reviewer_id, asin, unix_review_time, overall,
    CASE WHEN unix_review_time < 1514764800 THEN 'train' ELSE 'test' END AS dataset,
    nullif(count(asin) OVER product, 0) AS product_count_before,
    avg(overall) FILTER (asin IS NOT NULL) OVER product AS product_mean_before,
    nullif(count(reviewer_id) OVER reviewer, 0) AS reviewer_count_before,
    avg(overall) FILTER (reviewer_id IS NOT NULL) OVER reviewer AS reviewer_mean_before
FROM reviews
WHERE isfinite(overall) AND unix_review_time IS NOT NULL
WINDOW
    product AS (PARTITION BY asin ORDER BY unix_review_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    reviewer AS (PARTITION BY reviewer_id ORDER BY unix_review_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
