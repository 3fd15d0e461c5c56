-- The error of three plain means as predictions of the ratings from 2018 on.
WITH train AS (SELECT * FROM reviews WHERE isfinite(overall) AND unix_review_time < 1514764800),
test AS (SELECT * FROM reviews WHERE isfinite(overall) AND unix_review_time >= 1514764800),
predictions AS (
    SELECT 'global_mean' AS predictor, overall, NULL AS own_mean FROM test
    UNION ALL
    SELECT 'product_mean', overall, (SELECT avg(overall) FROM train WHERE asin = test.asin) FROM test
    UNION ALL
    SELECT 'reviewer_mean', overall, (SELECT avg(overall) FROM train WHERE reviewer_id = test.reviewer_id)
    FROM test
)
SELECT
    predictor,
    count(overall) AS test_rows,
    count(overall) FILTER (own_mean IS NULL AND predictor <> 'global_mean') AS fallback_rows,
    sqrt(avg((overall - coalesce(own_mean, (SELECT avg(overall) FROM train))) ** 2)) AS rmse
FROM unnest(['global_mean', 'product_mean', 'reviewer_mean']) AS predictors (predictor)
LEFT JOIN predictions USING (predictor)
GROUP BY predictor
