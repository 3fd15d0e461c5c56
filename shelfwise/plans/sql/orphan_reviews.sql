-- Reviewed ids that the catalog lacks.
SELECT asin, count(*) AS review_rows, count(DISTINCT reviewer_id) AS reviewers
FROM reviews
ANTI JOIN products USING (asin)
WHERE asin IS NOT NULL
GROUP BY asin
