-- Missing values and unlisted ids in the reviews, and the correlation of rating and price.
WITH observations AS (
    SELECT overall, price FROM reviews JOIN products USING (asin) WHERE isfinite(overall) AND isfinite(price)
)
SELECT
    count(*) AS review_rows,
    count(*) - count(reviewer_id) AS missing_reviewer_id,
    count(*) - count(asin) AS missing_asin,
    count(*) FILTER (overall IS NULL OR isnan(overall)) AS missing_overall,
    count(*) - count(helpful) AS missing_helpful,
    count(*) - count(unix_review_time) AS missing_unix_review_time,
    count(asin) FILTER (asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)) AS orphan_rows,
    (SELECT count(*) FROM observations) AS pairs,
    (
        SELECT CASE WHEN min(overall) < max(overall) AND min(price) < max(price) THEN corr(overall, price) END
        FROM observations
    ) AS correlation
FROM reviews
